-- uses: matches, spellings
SELECT a.semantic_type AS type_a, b.semantic_type AS type_b, count(*) AS shared_values,
       sum(cells)::BIGINT AS shared_cells, min(cell_value) AS example
FROM matches a JOIN matches b USING (cell_value) JOIN spellings USING (cell_value)
WHERE type_a <= type_b
GROUP BY ALL
