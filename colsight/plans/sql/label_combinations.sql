-- uses: tallies
WITH RECURSIVE held AS (
    SELECT DISTINCT dataset, semantic_type FROM tallies WHERE is_label
), subsets AS (
    SELECT dataset, [semantic_type] AS types FROM held
    UNION ALL
    SELECT dataset, list_append(types, semantic_type)
    FROM subsets JOIN held USING (dataset)
    WHERE semantic_type > types[-1]
)
SELECT array_to_string(types, ',') AS semantic_types, len(types)::INT AS type_count,
       count(*) AS dataset_count, count(*) / total AS support
FROM subsets, (SELECT count(DISTINCT dataset) AS total FROM column_values)
WHERE len(types) > 1
GROUP BY types, total
HAVING count(*) >= 2 AND 500 * count(*) >= total
