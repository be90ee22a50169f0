-- The pairs of extracted columns, both ways, that share at least half of their values.
-- uses: intersections
SELECT [dataset, column_name] AS source, [other_dataset, other_column] AS target
FROM intersections
WHERE least(size, other_size) >= 20 AND 3 * shared >= size + other_size
