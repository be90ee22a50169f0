-- One cell per record and header position.
-- uses: raw_columns
SELECT dataset, ordinal, column_name, row_id, published_at,
       nullif(cells[ordinal], '') AS cell_value
FROM raw_columns JOIN dataset_rows USING (dataset)
