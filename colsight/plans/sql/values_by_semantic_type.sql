-- uses: classify_values
SELECT semantic_type, cell_value, sum(cells)::BIGINT AS cells, count(*) AS column_count,
       count(DISTINCT dataset) AS dataset_count
FROM classify_values
WHERE semantic_type != 'OTHER'
GROUP BY ALL
