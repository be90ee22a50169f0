-- uses: pooled, dictionary_matches
SELECT dataset, column_name, cell_value, semantic_type, cells
FROM pooled JOIN dictionary_matches USING (cell_value)
WHERE semantic_type IN ('CITY', 'SUBJECT_IN_SCHOOL', 'AREA_OF_STUDY', 'LOCATION_TYPE')
