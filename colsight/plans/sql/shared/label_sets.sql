-- Each hand-labelled column with its true and its predicted labels.
-- uses: truth, upper_tallies
SELECT dataset, column_name, line_no, labels,
       coalesce(list(semantic_type ORDER BY place) FILTER (is_label), []) AS guesses
FROM truth LEFT JOIN upper_tallies USING (dataset, column_name)
GROUP BY ALL
