-- uses: pooled, pattern_matches
SELECT dataset, column_name, cell_value, cells
FROM pooled JOIN pattern_matches USING (cell_value)
WHERE semantic_type = 'BUSINESS_NAME'
