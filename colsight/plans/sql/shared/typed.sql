-- Each row of `counted` with its value's type and converted form.
WITH spelled AS (
    SELECT *,
           regexp_replace(cell_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
           replace(trimmed, '_', '') AS bare,
           CASE
               WHEN regexp_full_match(cell_value, '\d{5,6}')
                   THEN [cell_value[:4], cell_value[5:], '1']
               WHEN regexp_full_match(cell_value, '\d{4}(-\d\d?-|\.\d\d?\.)[ \d]?\d')
                   THEN regexp_split_to_array(cell_value, '[-.]')
               WHEN regexp_full_match(cell_value, '\d\d?/[ \d]?\d/\d{4}')
                   THEN list_select(string_split(cell_value, '/'), [3, 1, 2])
               WHEN regexp_full_match(cell_value, '\d\d?/\d{4}')
                   THEN list_select(string_split(cell_value || '/1', '/'), [2, 1, 3])
           END::INT[] AS parts
    FROM counted
), judged AS (
    SELECT *,
           IF(parts[1] > 0, try(make_date(parts[1], parts[2], parts[3])), NULL) AS date_value,
           CASE
               WHEN cell_value IS NULL THEN NULL
               WHEN date_value IS NOT NULL THEN 'DATE/TIME'
               WHEN regexp_matches(trimmed, '(^|\D)_|_(\D|$)') THEN 'TEXT'
               WHEN regexp_full_match(bare, '[+-]?0*\d{1,38}') THEN 'INTEGER'
               WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'REAL'
               WHEN regexp_full_match(bare, '(?i)[+-]?(nan|inf|infinity)') THEN 'REAL'
               ELSE 'TEXT'
           END AS value_type
    FROM spelled
)
SELECT * EXCLUDE (trimmed, bare, parts),
       IF(value_type = 'INTEGER', bare, NULL)::DECIMAL(38, 0) AS integer_value,
       IF(value_type = 'REAL', bare, NULL)::DOUBLE AS real_value
FROM judged
