-- The cleaned terms of every dictionary.
WITH fields AS (
    SELECT dict_name, term AS field FROM dictionary_terms WHERE dict_name != 'NEIGHBORHOOD'
    UNION ALL
    SELECT dict_name, short_form FROM dictionary_terms WHERE dict_name = 'COLOR'
    UNION ALL
    SELECT dict_name, regexp_replace(term, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|[ ./_,-]', '', 'g')
    FROM dictionary_terms
    WHERE dict_name = 'NEIGHBORHOOD'
)
SELECT dict_name, upper(field) AS term, count(*) AS entries
FROM fields
WHERE field != ''
GROUP BY ALL
