-- uses: profile_collection, column_type_counts, upper_raw_values AS column_values, tallies
WITH main AS (
    SELECT dataset, ordinal,
           first(value_type ORDER BY cells DESC,
                 list_position(['INTEGER', 'REAL', 'DATE/TIME', 'TEXT'], value_type)) AS main_type
    FROM column_type_counts
    GROUP BY ALL
), labelled AS (
    SELECT dataset AS column_id, max(matched_cells)::BIGINT AS matched,
           list(semantic_type ORDER BY place) FILTER (is_label) AS labels
    FROM tallies
    GROUP BY ALL
)
SELECT dataset, ordinal, column_name, non_empty_cells, empty_cells, distinct_values, main_type,
       coalesce(matched, 0) AS matched_cells, coalesce(labels, []) AS predicted_labels
FROM profile_collection
LEFT JOIN main USING (dataset, ordinal)
LEFT JOIN labelled ON column_id = dataset || '#' || ordinal
