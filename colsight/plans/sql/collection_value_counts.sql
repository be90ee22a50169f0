-- uses: raw_cells
SELECT dataset, ordinal, column_name, cell_value, count(*) AS freq
FROM raw_cells
GROUP BY ALL
