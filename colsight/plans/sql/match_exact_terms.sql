-- uses: pooled, spellings, terms
WITH hits AS (
    SELECT cell_value, dict_name FROM spellings JOIN terms ON term = upper(trimmed)
    WHERE dict_name != 'NEIGHBORHOOD'
    UNION ALL
    SELECT cell_value, dict_name FROM spellings JOIN terms ON term = upper(squashed)
    WHERE dict_name = 'NEIGHBORHOOD'
)
SELECT dataset, column_name, dict_name, count(*) AS matched_values,
       sum(cells)::BIGINT AS matched_cells, (max(total) - sum(cells))::BIGINT AS unmatched_cells
FROM (SELECT *, sum(cells) OVER (PARTITION BY dataset, column_name) AS total FROM pooled)
JOIN hits USING (cell_value)
GROUP BY ALL
