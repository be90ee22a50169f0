-- uses: pooled
SELECT dataset, column_name,
       cell_value.regexp_replace('\pL+', 'A', 'g').regexp_replace('\d', '9', 'g')
           .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g') AS shape,
       sum(pooled.cells)::BIGINT AS cells, count(*) AS distinct_values,
       first(cell_value ORDER BY pooled.cells DESC, cell_value) AS example
FROM pooled
WHERE cell_value != ''
GROUP BY ALL
