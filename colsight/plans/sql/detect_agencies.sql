-- uses: pooled, dictionary_matches
SELECT dataset, column_name, cell_value, matched_by, cells
FROM pooled JOIN dictionary_matches USING (cell_value)
WHERE semantic_type = 'CITY_AGENCY'
