-- Every distinct non-empty entry of the raw records.
SELECT DISTINCT cell_value
FROM (SELECT unnest(cells) AS cell_value FROM dataset_rows)
WHERE cell_value != ''
