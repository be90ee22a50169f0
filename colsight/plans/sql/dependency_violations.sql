-- uses: functional_dependencies
WITH compared AS (
    SELECT dataset, from_ordinal, to_ordinal, row_id, cells[from_ordinal] AS from_value,
           cells[to_ordinal] AS to_value,
           count(*) OVER (PARTITION BY dataset, from_ordinal, to_ordinal, from_value, to_value) AS n
    FROM functional_dependencies JOIN dataset_rows USING (dataset)
    WHERE from_value != '' AND to_value != ''
)
SELECT * EXCLUDE (n), first(to_value) OVER same_case AS expected_value,
       first(n) OVER same_case AS agreeing_rows
FROM compared
WINDOW same_case AS (
    PARTITION BY dataset, from_ordinal, to_ordinal, from_value ORDER BY n DESC, to_value)
QUALIFY to_value != expected_value
