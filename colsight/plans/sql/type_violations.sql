-- uses: collection_value_counts AS counted, typed
WITH kinds AS (
    SELECT *, IF(value_type IN ('INTEGER', 'REAL'), 'NUMBER', value_type) AS value_kind,
           sum(freq) OVER (PARTITION BY dataset, ordinal) AS filled
    FROM typed
    WHERE cell_value IS NOT NULL
), main AS (
    SELECT dataset, ordinal, value_kind AS main_kind
    FROM kinds
    GROUP BY ALL
    HAVING 10 * sum(freq) >= 9 * max(filled)
)
SELECT dataset, ordinal, column_name, cell_value, main_kind, value_kind, freq AS cells
FROM kinds JOIN main USING (dataset, ordinal)
WHERE value_kind != main_kind
