-- uses: raw_cells, distinct_entries AS counted, typed
WITH months AS (
    SELECT dataset, ordinal, date_trunc('month', published_at)::DATE AS month_start,
           count(*) AS cells,
           [count(*) FILTER (value_type IS NULL), count(integer_value), count(real_value),
            count(date_value), count(*) FILTER (value_type = 'TEXT')] AS mix
    FROM raw_cells LEFT JOIN typed USING (cell_value)
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT now.dataset, now.ordinal, now.month_start, now.cells, earlier.month_start AS previous_month,
       list_sum(list_transform(range(1, 6),
           lambda i: abs(now.mix[i] / now.cells - earlier.mix[i] / earlier.cells))) / 2 AS drift
FROM months now ASOF LEFT JOIN months earlier
    ON now.dataset = earlier.dataset AND now.ordinal = earlier.ordinal
    AND now.month_start > earlier.month_start
