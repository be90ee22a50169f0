-- uses: links, truth, column_domains
WITH RECURSIVE walks(member, label, steps, longest) AS (
    SELECT [c.dataset, c.column_name], labels[1], 0, domain_size
    FROM column_domains c
    JOIN truth t ON t.dataset = upper(c.dataset) AND t.column_name = upper(c.column_name)
    WHERE labels != []
    UNION
    SELECT target, label, steps + 1, longest
    FROM walks JOIN links ON source = member
    WHERE steps < longest
)
SELECT dataset, column_name, first(walks.label ORDER BY steps, walks.label) AS label,
       min(steps) AS hops
FROM column_domains LEFT JOIN walks ON member = [dataset, column_name]
GROUP BY ALL
