-- uses: pooled, spellings, terms
WITH hits AS (
    SELECT cell_value, dict_name, count(*) = max(total) AS all_known
    FROM (
        SELECT cell_value, len(found) AS total, unnest(found) AS term
        FROM (SELECT *, regexp_extract_all(upper(cell_value), '[\pL\pN_]+') AS found FROM spellings)
    )
    JOIN terms USING (term)
    GROUP BY ALL
)
SELECT dataset, column_name, dict_name, sum(cells)::BIGINT AS any_cells,
       sum(IF(all_known, cells, 0))::BIGINT AS all_cells
FROM pooled JOIN hits USING (cell_value)
GROUP BY ALL
