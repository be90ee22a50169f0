-- uses: truth, upper_tallies, type_names
WITH trials AS (
    SELECT basis, threshold_pct::INT AS threshold_pct, semantic_type,
           semantic_type IN labels AS is_actual,
           100 * cells > threshold_pct * IF(basis = 'ALL', all_cells, matched_cells) AS is_predicted
    FROM type_names
    LEFT JOIN truth ON true
    LEFT JOIN upper_tallies USING (dataset, column_name, semantic_type),
    (VALUES ('MATCHED'), ('ALL')) AS b(basis), range(0, 100, 10) AS t(threshold_pct)
), by_type AS (
    SELECT basis, threshold_pct, semantic_type,
           count(*) FILTER (is_actual AND is_predicted) AS hits,
           count(*) FILTER (is_actual) AS given, count(*) FILTER (is_predicted) AS made
    FROM trials
    GROUP BY ALL
)
SELECT basis, threshold_pct, sum(hits)::BIGINT AS correct, sum(given)::BIGINT AS actual,
       sum(made)::BIGINT AS predicted,
       correct / greatest(predicted, 1) AS micro_precision,
       correct / greatest(actual, 1) AS micro_recall,
       avg(hits / greatest(made, 1)) AS macro_precision,
       avg(hits / greatest(given, 1)) AS macro_recall
FROM by_type
GROUP BY basis, threshold_pct
