-- uses: collection_value_counts AS counted, typed
SELECT *, cells / sum(cells) OVER (PARTITION BY dataset, ordinal) AS share
FROM (
    SELECT dataset, ordinal, column_name,
           CASE regexp_replace(cell_value, '[\d ]', '', 'g')
               WHEN '' THEN '%Y%m' WHEN '--' THEN '%Y-%m-%d' WHEN '//' THEN '%m/%d/%Y'
               WHEN '/' THEN '%m/%Y' WHEN '..' THEN '%Y.%m.%d'
           END AS date_format,
           sum(freq)::BIGINT AS cells, min(date_value)::VARCHAR AS first_date,
           max(date_value)::VARCHAR AS last_date
    FROM typed
    WHERE value_type = 'DATE/TIME'
    GROUP BY ALL
)
