-- uses: detect_coordinates
WITH points AS (
    SELECT *, string_split(regexp_replace(cell_value, '[^-\d.,]', '', 'g'), ',')::DOUBLE[] AS point
    FROM detect_coordinates
)
SELECT dataset, column_name, sum(cells)::BIGINT AS cells, count(*) AS distinct_values,
       min(point[1]) AS south, max(point[1]) AS north, min(point[2]) AS west, max(point[2]) AS east
FROM points
GROUP BY ALL
