-- uses: listings
SELECT file_name, string_split(upper(file_name), '.')[1] AS dataset,
       string_split(upper(file_name), '.')[2] AS column_name, count(place) AS times_listed,
       CASE WHEN count(place) = 0 THEN 'UNLISTED' WHEN count(file_text) = 0 THEN 'MISSING'
            ELSE 'READY' END AS status
FROM listings FULL JOIN column_files USING (file_name)
GROUP BY ALL
