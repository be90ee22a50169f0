-- Every distinct extracted value in the forms that the detectors look at.
SELECT cell_value, sum(freq)::BIGINT AS cells,
       lower(cell_value) AS lowered,
       regexp_replace(cell_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
       trim(cell_value, ' []_-`/.,''') AS stripped,
       regexp_replace(trimmed, '[ ./_,-]', '', 'g') AS squashed,
       regexp_extract_all(cell_value, '[\pL\pN_]+') AS words
FROM column_values
WHERE cell_value IS NOT NULL
GROUP BY cell_value
