-- The cells of each type in each extracted column, and whether the type is a label.
-- uses: classify_values, route_columns
WITH totals AS (
    SELECT dataset, column_name, semantic_type,
           coalesce(list_position(candidates, semantic_type), 99) AS place,
           sum(cells)::BIGINT AS cells
    FROM classify_values JOIN route_columns USING (dataset, column_name)
    GROUP BY ALL
)
SELECT *, sum(cells) OVER same_column AS all_cells,
       sum(IF(semantic_type = 'OTHER', 0, cells)) OVER same_column AS matched_cells,
       semantic_type != 'OTHER' AND matched_cells != 0 AND 5 * cells > 2 * matched_cells AS is_label
FROM totals
WINDOW same_column AS (PARTITION BY dataset, column_name)
