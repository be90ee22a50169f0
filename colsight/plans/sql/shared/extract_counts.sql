-- The value counts of the extracted columns, with null and '' as one value.
SELECT dataset, 0 AS ordinal, column_name, nullif(cell_value, '') AS cell_value,
       sum(freq)::BIGINT AS freq
FROM column_values
GROUP BY ALL
