-- Each finite number of `counted` with the mean of its column and type, and its distance from it.
-- uses: typed
WITH shifted AS (
    SELECT *,
           coalesce(integer_value::DOUBLE, real_value) AS number,
           coalesce((integer_value::HUGEINT - min(integer_value::HUGEINT) OVER kind)::DOUBLE,
                    real_value - min(real_value) OVER kind) AS excess
    FROM typed
    WHERE integer_value IS NOT NULL OR isfinite(real_value)
    WINDOW kind AS (PARTITION BY dataset, ordinal, column_name, value_type)
)
SELECT *,
       sum(number * freq) OVER kind / sum(freq) OVER kind AS mean,
       excess - sum(excess * freq) OVER kind / sum(freq) OVER kind AS distance
FROM shifted
WINDOW kind AS (PARTITION BY dataset, ordinal, column_name, value_type)
