-- uses: collection_value_counts AS counted, typed
SELECT *, cells / sum(cells) OVER (PARTITION BY dataset, ordinal) AS share
FROM (
    SELECT dataset, ordinal, column_name, value_type, sum(freq)::BIGINT AS cells,
           count(*) AS distinct_values
    FROM typed
    WHERE cell_value IS NOT NULL
    GROUP BY ALL
)
