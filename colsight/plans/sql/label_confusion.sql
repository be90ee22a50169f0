-- uses: label_sets
WITH filled AS (
    SELECT IF(labels = [], ['NONE'], labels) AS given, IF(guesses = [], ['NONE'], guesses) AS made
    FROM label_sets
)
SELECT true_label, predicted_label, count(*) AS column_count,
       count(*) FILTER (true_label NOT IN made) AS missed_count
FROM filled, unnest(given) AS g(true_label), unnest(made) AS m(predicted_label)
GROUP BY ALL
