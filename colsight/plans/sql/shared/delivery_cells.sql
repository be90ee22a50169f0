-- Every raw cell, and whether it came with the delivery rather than with the history.
-- uses: raw_cells
SELECT dataset, ordinal, row_id, cell_value,
       coalesce(published_at >= TIMESTAMP '2024-10-01', false) AS delivered
FROM raw_cells
