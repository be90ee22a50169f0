-- The generic profile of each column of `counted`.
-- uses: typed, centered
WITH moments AS (
    SELECT dataset, ordinal, column_name, value_type, any_value(mean) AS mean,
           sqrt(sum(freq * distance * distance) / sum(freq)) AS stddev
    FROM centered
    GROUP BY ALL
), facts AS (
    SELECT *, IF(value_type = 'TEXT', length(cell_value), NULL) AS text_length FROM typed
    UNION ALL BY NAME
    SELECT * FROM moments
)
SELECT dataset, ordinal, column_name,
       coalesce(sum(freq) FILTER (cell_value IS NOT NULL), 0)::BIGINT AS non_empty_cells,
       coalesce(sum(freq) FILTER (cell_value IS NULL), 0)::BIGINT AS empty_cells,
       count(freq) AS distinct_values,
       (list(cell_value ORDER BY freq DESC, cell_value NULLS FIRST)
           FILTER (freq IS NOT NULL))[:5] AS frequent_values,
       coalesce(sum(freq) FILTER (value_type = 'INTEGER'), 0)::BIGINT AS integer_count,
       min(integer_value) AS integer_min,
       max(integer_value) AS integer_max,
       max(mean) FILTER (value_type = 'INTEGER') AS integer_mean,
       max(stddev) FILTER (value_type = 'INTEGER') AS integer_stddev,
       coalesce(sum(freq) FILTER (value_type = 'REAL'), 0)::BIGINT AS real_count,
       min(real_value) AS real_min,
       max(real_value) AS real_max,
       max(IF(NOT isfinite(real_value), 'NaN', mean)) FILTER (value_type = 'REAL') AS real_mean,
       max(IF(NOT isfinite(real_value), 'NaN', stddev)) FILTER (value_type = 'REAL') AS real_stddev,
       coalesce(sum(freq) FILTER (value_type = 'DATE/TIME'), 0)::BIGINT AS date_count,
       min(date_value) || ' 00:00:00' AS date_min,
       max(date_value) || ' 00:00:00' AS date_max,
       count(text_length) AS text_count,
       (list(cell_value ORDER BY text_length, cell_value)
           FILTER (text_length > 0))[:5] AS shortest_values,
       (list(cell_value ORDER BY text_length DESC, cell_value)
           FILTER (text_length > 0))[:5] AS longest_values,
       avg(text_length) AS average_length
FROM facts
GROUP BY dataset, ordinal, column_name
