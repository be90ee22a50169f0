-- The value counts of the service requests.
SELECT 'service_requests' AS dataset, ordinal::INT AS ordinal, column_name,
       nullif(cell, '') AS cell_value, count(*) AS freq
FROM (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal,
           unnest(cells) AS cell
    FROM (SELECT json_keys(to_json(r)) AS names, [*COLUMNS(*)] AS cells FROM service_requests r)
)
GROUP BY ALL
