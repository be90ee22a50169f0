-- The profile of every column of `expected`, with zero counts for those that have no cells.
-- uses: profiled
SELECT * FROM profiled
UNION ALL BY NAME
SELECT *, 0 AS non_empty_cells, 0 AS empty_cells, 0 AS distinct_values, [] AS frequent_values,
       0 AS integer_count, 0 AS real_count, 0 AS date_count, 0 AS text_count
FROM expected ANTI JOIN profiled USING (dataset, ordinal)
