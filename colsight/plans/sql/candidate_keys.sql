-- uses: raw_cells
WITH identifying AS (
    SELECT a.dataset, a.ordinal AS low, b.ordinal AS high, count(*) AS row_count
    FROM raw_cells a JOIN raw_cells b ON a.row_id = b.row_id AND a.ordinal <= b.ordinal
    GROUP BY ALL
    HAVING count(*) >= 20 AND count(a.cell_value || b.cell_value) = count(*)
        AND count(DISTINCT [a.cell_value, b.cell_value]) = count(*)
)
SELECT dataset, IF(low = high, low::VARCHAR, low || ',' || high) AS key_ordinals,
       IF(low = high, 1, 2) AS key_size, row_count
FROM identifying pair
WHERE low = high OR NOT EXISTS (
    FROM identifying single
    WHERE single.dataset = pair.dataset AND single.low = single.high
        AND single.low IN (pair.low, pair.high)
)
