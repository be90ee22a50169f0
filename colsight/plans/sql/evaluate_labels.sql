-- uses: label_sets, type_names
SELECT semantic_type,
       count(*) FILTER (semantic_type IN labels AND semantic_type IN guesses) AS correct,
       count(*) FILTER (semantic_type IN labels) AS actual,
       count(*) FILTER (semantic_type IN guesses) AS predicted,
       correct / greatest(predicted, 1) AS precision,
       correct / greatest(actual, 1) AS recall
FROM type_names LEFT JOIN label_sets ON true
GROUP BY semantic_type
