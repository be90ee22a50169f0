-- uses: raw_cells
WITH combinations AS (
    SELECT a.dataset, a.ordinal AS from_ordinal, b.ordinal AS to_ordinal,
           a.cell_value AS x, b.cell_value AS y, count(*) AS n
    FROM raw_cells a JOIN raw_cells b ON a.row_id = b.row_id AND a.ordinal != b.ordinal
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY dataset, from_ordinal, to_ordinal, x ORDER BY n DESC)
               AS place,
           sum(n) OVER (PARTITION BY dataset, from_ordinal, to_ordinal, y) AS with_y
    FROM combinations
)
SELECT dataset, from_ordinal, to_ordinal, sum(n)::BIGINT AS compared_rows,
       count(DISTINCT x) AS from_values, count(DISTINCT y) AS to_values,
       sum(IF(place > 1, n, 0))::BIGINT AS violating_rows
FROM ranked
GROUP BY ALL
HAVING compared_rows >= 20 AND 2 * from_values <= compared_rows
    AND 100 * violating_rows <= compared_rows AND 10 * max(with_y) <= 9 * compared_rows
