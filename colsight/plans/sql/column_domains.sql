-- uses: links
WITH RECURSIVE reach(origin, member) AS (
    SELECT DISTINCT [dataset, column_name], [dataset, column_name] FROM column_values
    UNION
    SELECT origin, target FROM reach JOIN links ON source = member
)
SELECT origin[1] AS dataset, origin[2] AS column_name, min(member)[1] AS domain_dataset,
       min(member)[2] AS domain_column, count(*) AS domain_size
FROM reach
GROUP BY origin
