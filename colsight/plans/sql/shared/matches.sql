-- Every distinct extracted value with each of the 23 types that it matches.
-- uses: pattern_matches, dictionary_matches
SELECT cell_value, semantic_type FROM pattern_matches
UNION ALL
SELECT cell_value, semantic_type FROM dictionary_matches
