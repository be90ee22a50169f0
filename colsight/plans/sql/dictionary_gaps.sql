-- uses: classify_values, tallies
WITH gaps AS (
    SELECT label.semantic_type, cell_value, count(*) AS column_count, sum(v.cells)::BIGINT AS cells
    FROM classify_values v JOIN tallies label USING (dataset, column_name)
    WHERE is_label AND v.semantic_type = 'OTHER' AND cell_value != ''
    GROUP BY ALL
)
SELECT semantic_type,
       row_number() OVER (PARTITION BY semantic_type
                          ORDER BY column_count DESC, cells DESC, cell_value)::INT AS rank,
       cell_value, column_count, cells
FROM gaps
QUALIFY rank <= 50
