-- uses: pooled, route_columns, matches
SELECT dataset, column_name, cell_value,
       coalesce(candidates[min(list_position(candidates, matches.semantic_type))], 'OTHER')
           AS semantic_type,
       cells
FROM pooled JOIN route_columns USING (dataset, column_name) LEFT JOIN matches USING (cell_value)
GROUP BY dataset, column_name, cell_value, cells, candidates
