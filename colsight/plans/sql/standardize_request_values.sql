-- uses: request_comparisons AS compared, similar_terms
WITH best AS (
    SELECT column_name, cell_value, freq AS cells, max(term) FILTER (term = text) AS equal,
           first(term ORDER BY similarity DESC, term) FILTER (similarity > 0) AS closest
    FROM compared LEFT JOIN similar_terms USING (dict_name, text, term)
    GROUP BY ALL
)
SELECT column_name, cell_value, coalesce(equal, closest, cell_value) AS standard_value,
       IF(equal IS NOT NULL, 'TERM', IF(closest IS NOT NULL, 'FUZZY', 'NONE')) AS matched_by, cells
FROM best
