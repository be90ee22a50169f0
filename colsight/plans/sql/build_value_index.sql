-- uses: raw_cells
WITH postings AS (
    SELECT token, dataset, ordinal, count(*) AS n
    FROM (
        SELECT dataset, ordinal,
               unnest(list_distinct(regexp_extract_all(upper(cell_value), '[\pL\pN_]+'))) AS token
        FROM raw_cells
    )
    GROUP BY ALL
)
SELECT token, sum(n)::BIGINT AS cells, count(*) AS column_count,
       count(DISTINCT dataset) AS dataset_count,
       first(dataset ORDER BY n DESC, dataset, ordinal) AS top_dataset,
       first(ordinal ORDER BY n DESC, dataset, ordinal) AS top_ordinal
FROM postings
GROUP BY token
