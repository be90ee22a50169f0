-- uses: pooled, dictionary_matches
SELECT dataset, column_name, cell_value, cells
FROM pooled JOIN dictionary_matches USING (cell_value)
WHERE semantic_type = 'SCHOOL_LEVEL'
