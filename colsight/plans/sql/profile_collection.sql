-- uses: collection_value_counts AS counted, raw_columns AS expected, completed
SELECT * FROM completed
