-- uses: intersections
SELECT dataset, column_name, other_dataset, other_column, shared AS shared_values,
       shared / size AS containment, shared / (size + other_size - shared) AS jaccard
FROM intersections
WHERE dataset != other_dataset AND size >= 20 AND 10 * shared >= 9 * size
