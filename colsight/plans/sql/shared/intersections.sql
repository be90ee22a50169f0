-- Every ordered pair of extracted columns with a value in common, and the sizes of their sets.
-- uses: pooled
WITH members AS (
    SELECT dataset, column_name, cell_value, count(*) OVER (PARTITION BY dataset, column_name) AS n
    FROM pooled
    WHERE cell_value != ''
)
SELECT a.dataset, a.column_name, b.dataset AS other_dataset, b.column_name AS other_column,
       a.n AS size, b.n AS other_size, count(*) AS shared
FROM members a JOIN members b USING (cell_value)
WHERE a.dataset != b.dataset OR a.column_name != b.column_name
GROUP BY ALL
