-- The value counts of the typed warehouse tables, read as text.
WITH records AS (
    SELECT 'orders' AS dataset, json_keys(to_json(t)) AS names,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM (SELECT * REPLACE (o_orderdate::DATE AS o_orderdate) FROM orders) t
    UNION ALL
    SELECT 'lineitem' AS dataset, json_keys(to_json(t)) AS names,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM (SELECT * REPLACE (l_shipdate::DATE AS l_shipdate) FROM lineitem) t
    UNION ALL
    SELECT 'customer' AS dataset, json_keys(to_json(t)) AS names,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM customer t
    UNION ALL
    SELECT 'part' AS dataset, json_keys(to_json(t)) AS names,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM part t
    UNION ALL
    SELECT 'documents' AS dataset, json_keys(to_json(t)) AS names,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM documents t
)
SELECT dataset, ordinal::INT AS ordinal, column_name, nullif(cell, '') AS cell_value,
       count(*) AS freq
FROM (
    SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal,
           unnest(cells) AS cell
    FROM records
)
GROUP BY ALL
