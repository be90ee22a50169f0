-- uses: raw_cells
WITH postings AS (
    SELECT token, dataset, ordinal, count(*) AS n
    FROM (
        SELECT dataset, ordinal,
               unnest(list_distinct(regexp_extract_all(upper(cell_value), '[\pL\pN_]+'))) AS token
        FROM raw_cells
    )
    GROUP BY ALL
), searches AS (
    SELECT search_text, list_distinct(regexp_extract_all(search_text, '[\pL\pN_]+')) AS tokens
    FROM (SELECT DISTINCT upper(term) AS search_text FROM dictionary_terms)
), hits AS (
    SELECT search_text, dataset, ordinal, min(n) AS n
    FROM (SELECT *, unnest(tokens) AS token FROM searches) JOIN postings USING (token)
    GROUP BY ALL
    HAVING count(*) = max(len(tokens))
)
SELECT search_text, dataset,
       (row_number() OVER (PARTITION BY search_text ORDER BY max(n) DESC, dataset))::INT AS rank,
       first(ordinal ORDER BY n DESC, ordinal) AS ordinal, max(n) AS score,
       count(*)::INT AS hit_columns
FROM hits
GROUP BY search_text, dataset
