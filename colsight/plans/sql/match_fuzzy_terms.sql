-- uses: spellings, spelling_comparisons AS compared, similar_terms
SELECT dict_name, cell_value, term AS best_term, floor(similarity + 0.5)::INT AS score, cells
FROM spellings JOIN similar_terms ON text = cell_value
QUALIFY row_number() OVER (PARTITION BY dict_name, cell_value ORDER BY similarity DESC, term) = 1
