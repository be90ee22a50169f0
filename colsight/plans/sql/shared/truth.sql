-- The last hand labels of each column.
WITH lines AS (
    SELECT upper(dataset) AS dataset, upper(column_name) AS column_name, line_no,
           regexp_replace(label1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS first,
           regexp_replace(label2, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS second
    FROM hand_labels
    WHERE dataset IS NOT NULL AND column_name IS NOT NULL
)
SELECT dataset, column_name,
       list_filter([first, nullif(second, first)], lambda label: label != '') AS labels,
       line_no, count(*) OVER same_column AS times_labelled
FROM lines
WINDOW same_column AS (PARTITION BY dataset, column_name)
QUALIFY line_no = max(line_no) OVER same_column
