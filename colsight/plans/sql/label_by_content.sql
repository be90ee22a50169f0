-- uses: pooled, matches, route_columns
SELECT dataset, column_name, semantic_type, sum(cells)::BIGINT AS matched_cells,
       filled::BIGINT AS non_empty_cells, semantic_type IN candidates AS is_candidate
FROM (
    SELECT *, sum(cells) OVER (PARTITION BY dataset, column_name) AS filled
    FROM pooled
    WHERE cell_value != ''
)
JOIN matches USING (cell_value)
JOIN route_columns USING (dataset, column_name)
GROUP BY dataset, column_name, semantic_type, filled, candidates
HAVING 5 * sum(cells) > 2 * filled
