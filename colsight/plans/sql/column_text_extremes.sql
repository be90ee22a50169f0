-- uses: collection_value_counts AS counted, typed
SELECT dataset, ordinal, column_name, extreme,
       row_number() OVER (PARTITION BY dataset, ordinal, extreme
                          ORDER BY direction * length(cell_value), cell_value)::INT AS rank,
       cell_value, length(cell_value)::INT AS length, freq AS cells
FROM typed, (VALUES ('SHORTEST', 1), ('LONGEST', -1)) AS ends(extreme, direction)
WHERE value_type = 'TEXT'
QUALIFY rank <= 5
