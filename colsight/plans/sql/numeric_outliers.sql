-- uses: collection_value_counts AS counted, centered
SELECT dataset, ordinal, column_name, cell_value, value_type,
       distance / nullif(sqrt(sum(freq * distance * distance) OVER kind / sum(freq) OVER kind), 0)
           AS z_score,
       freq AS cells
FROM centered
WINDOW kind AS (PARTITION BY dataset, ordinal, value_type)
QUALIFY round(abs(z_score), 6) > 3
