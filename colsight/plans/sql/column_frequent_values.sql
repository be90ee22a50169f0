-- uses: collection_value_counts
SELECT dataset, ordinal, column_name,
       row_number() OVER (same_column ORDER BY freq DESC, cell_value NULLS FIRST)::INT AS rank,
       cell_value, freq, freq / sum(freq) OVER same_column AS share
FROM collection_value_counts
WINDOW same_column AS (PARTITION BY dataset, ordinal)
QUALIFY rank <= 5
