-- The extracted columns with one row per value.
SELECT dataset, column_name, cell_value, sum(freq)::BIGINT AS cells
FROM column_values
GROUP BY ALL
