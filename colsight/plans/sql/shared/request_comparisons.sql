-- Each value of the three checked request columns against every term of its dictionary.
-- uses: request_values
WITH checked(column_name, dict_name) AS (
    VALUES ('site_borough', 'BOROUGH'), ('site_neighborhood', 'NEIGHBORHOOD'),
           ('towed_make', 'CAR_MAKE')
)
SELECT column_name, cell_value, freq, dict_name,
       upper(regexp_replace(cell_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS text,
       nullif(upper(regexp_replace(term, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS term
FROM request_values JOIN checked USING (column_name) LEFT JOIN dictionary_terms USING (dict_name)
WHERE cell_value IS NOT NULL
