-- uses: spellings, terms
WITH starts AS (
    SELECT dict_name, term, unnest(range(1, length(term))) AS first FROM terms
), pieces AS (
    SELECT DISTINCT dict_name, term, term[first:last] AS cell_value
    FROM (SELECT *, unnest(range(first + 4, length(term) + 1)) AS last FROM starts)
)
SELECT dict_name, cell_value, count(*) AS term_count,
       first(term ORDER BY length(term), term) AS shortest_term, cells
FROM spellings JOIN pieces USING (cell_value)
GROUP BY dict_name, cell_value, cells
HAVING bool_and(term != cell_value)
