-- Every header position of the raw datasets.
SELECT dataset, generate_subscripts(column_names, 1)::INT AS ordinal,
       unnest(column_names) AS column_name
FROM dataset_headers
