-- uses: raw_columns, collection_value_counts
WITH by_row AS (
    SELECT dataset, column_names IS NOT NULL AS has_header, count(row_id) AS row_count,
           count(row_id) - count(DISTINCT list_transform(cells, lambda cell: coalesce(cell, '')))
               AS repeated_rows,
           count(*) FILTER (len(cells) < len(column_names)) AS short,
           count(*) FILTER (len(cells) > len(column_names)) AS long
    FROM dataset_headers FULL JOIN dataset_rows USING (dataset)
    GROUP BY ALL
), by_column AS (
    SELECT dataset, ordinal, count(cell_value) AS variety
    FROM raw_columns LEFT JOIN collection_value_counts USING (dataset, ordinal)
    GROUP BY ALL
)
SELECT dataset, has_header, row_count, repeated_rows,
       IF(has_header, short, NULL) AS short_rows, IF(has_header, long, NULL) AS long_rows,
       IF(has_header, count(*) FILTER (variety = 0), NULL)::INT AS empty_columns,
       IF(has_header, count(*) FILTER (variety = 1), NULL)::INT AS constant_columns
FROM by_row LEFT JOIN by_column USING (dataset)
GROUP BY dataset, has_header, row_count, repeated_rows, short, long
