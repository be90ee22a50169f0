-- uses: collection_value_counts
WITH judged AS (
    SELECT *,
           NOT regexp_matches(cell_value, '[\pL\pN]')
           OR upper(regexp_replace(cell_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
               IN ('N/A', 'NA', 'NAN', 'NONE', 'NULL', 'TBD', 'UNKNOWN', 'UNSPECIFIED') AS poses
    FROM collection_value_counts
)
SELECT dataset, ordinal, column_name,
       sum(IF(poses IS NULL, freq, 0))::BIGINT AS empty_cells,
       sum(IF(poses, freq, 0))::BIGINT AS placeholder_cells,
       sum(IF(NOT poses, freq, 0))::BIGINT AS usable_cells,
       first(cell_value ORDER BY freq DESC, cell_value) FILTER (poses) AS top_placeholder
FROM judged
GROUP BY ALL
HAVING placeholder_cells > 0
