-- uses: collection_value_counts AS counted, typed
WITH numbers AS (
    SELECT dataset, ordinal, freq, coalesce(integer_value::VARCHAR::DOUBLE, real_value) AS number
    FROM typed
    WHERE isfinite(number)
), placed AS (
    SELECT *, (number - min(number) OVER whole)
              / nullif(max(number) OVER whole - min(number) OVER whole, 0) AS place
    FROM numbers
    WINDOW whole AS (PARTITION BY dataset, ordinal)
)
SELECT dataset, ordinal, least(floor(coalesce(place, 0) * 10) + 1, 10)::INT AS bin,
       sum(freq)::BIGINT AS cells, min(number) AS min_value, max(number) AS max_value
FROM placed
GROUP BY ALL
