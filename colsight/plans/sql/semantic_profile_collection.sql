-- uses: tallies, type_names
SELECT dataset, column_name,
       coalesce(list(semantic_type ORDER BY place) FILTER (cells != 0), []) AS semantic_types,
       coalesce(list(cells ORDER BY place) FILTER (cells != 0), []) AS type_cells,
       coalesce(list(semantic_type ORDER BY place) FILTER (is_label), []) AS predicted_labels,
       list_filter(regexp_extract_all(upper(column_name), '[\pL\pN_]+'),
                   lambda word: word = 'OTHER' OR list_contains(names, word)) AS header_labels
FROM tallies, (SELECT list(semantic_type) AS names FROM type_names)
GROUP BY dataset, column_name, names
