-- uses: request_values AS counted, typed
WITH options(place, storage_type, fits) AS (
    VALUES (1, 'INTEGER', ['INTEGER']), (2, 'REAL', ['INTEGER', 'REAL']),
           (3, 'DATE/TIME', ['DATE/TIME']), (4, 'TEXT', ['INTEGER', 'REAL', 'DATE/TIME', 'TEXT'])
), tried AS (
    SELECT column_name, place, storage_type,
           sum(IF(value_type IN fits, freq, 0))::BIGINT AS loaded_cells,
           sum(IF(value_type NOT IN fits, freq, 0))::BIGINT AS rejected_cells,
           sum(IF(value_type IS NULL, freq, 0))::BIGINT AS empty_cells
    FROM typed, options
    GROUP BY ALL
)
SELECT * EXCLUDE (place)
FROM tried
WHERE storage_type = 'TEXT' OR loaded_cells > 0 AND loaded_cells >= 9 * rejected_cells
QUALIFY place = min(place) OVER (PARTITION BY column_name)
