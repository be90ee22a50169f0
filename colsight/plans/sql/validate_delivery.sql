-- uses: delivery_cells AS counted, typed
WITH seen AS (
    SELECT dataset, ordinal, row_id, cell_value, delivered,
           count(*) FILTER (NOT delivered) OVER same_value AS earlier,
           min(row_id) FILTER (delivered) OVER same_value AS first_row,
           bool_and(delivered) OVER (PARTITION BY dataset, ordinal, value_type) AS new_type
    FROM typed
    WINDOW same_value AS (PARTITION BY dataset, ordinal, cell_value)
), judged AS (
    SELECT *, delivered AND IF(cell_value IS NULL, rule = 'FILLED', CASE rule
                  WHEN 'TYPE' THEN new_type
                  WHEN 'KNOWN' THEN earlier = 0
                  WHEN 'UNIQUE' THEN earlier > 0 OR first_row < row_id END) AS fails,
           NOT delivered AND IF(cell_value IS NULL, 'FILLED', IF(earlier > 1, 'UNIQUE', 'KNOWN'))
               = rule AS refutes
    FROM seen, unnest(['TYPE', 'FILLED', 'KNOWN', 'UNIQUE']) AS rules(rule)
)
SELECT dataset, ordinal, rule, count(*) FILTER (delivered) AS delivered_rows,
       count(*) FILTER (fails) AS failed_rows, min(row_id) FILTER (fails) AS first_failed_row
FROM judged
GROUP BY ALL
HAVING count(cell_value) FILTER (NOT delivered) >= 20 AND NOT bool_or(refutes)
