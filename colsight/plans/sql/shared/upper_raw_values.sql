-- The upper-cased values of the raw datasets, in the form of extracted columns.
-- uses: collection_value_counts
SELECT dataset || '#' || ordinal AS dataset, coalesce(column_name, '') AS column_name,
       upper(cell_value) AS cell_value, freq
FROM collection_value_counts
