WITH cleaned AS (
    SELECT DISTINCT dataset, regexp_replace(upper(entry), '[^\pL\pN]', '', 'g') AS name
    FROM (SELECT dataset, unnest(column_names) AS entry FROM dataset_headers)
), names AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS n FROM cleaned WHERE name != ''
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*)::INT AS shared_names,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM names a JOIN names b ON a.name = b.name AND a.dataset < b.dataset
GROUP BY a.dataset, b.dataset, a.n, b.n
HAVING count(*) >= 3 AND 5 * count(*) >= 4 * (a.n + b.n - count(*))
