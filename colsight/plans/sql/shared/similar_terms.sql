-- The (dict_name, text, term) rows of `compared` that are similar enough, with their score.
-- The longest common subsequence is found by the textbook table, one row of it per step.
WITH RECURSIVE close AS (
    SELECT DISTINCT dict_name, text, term, length(text) AS m, length(term) AS n
    FROM compared
    -- This edit distance counts bytes, so it gets an allowance for longer characters.
    WHERE CASE WHEN m >= 5 AND abs(m - n) <= 2
               THEN levenshtein(text, term) <= (m + n) / 8 + strlen(text) + strlen(term) - m - n END
), steps AS (
    SELECT *, 0 AS i, list_transform(range(n + 1), lambda j: 0) AS best FROM close
    UNION ALL
    SELECT dict_name, text, term, m, n, i + 1,
           list_transform(range(n + 1), lambda j: greatest(best[j + 1], list_max(
               list_transform(range(1, j + 1), lambda k: best[k] + (term[k] = text[i + 1])::INT))))
    FROM steps
    WHERE i < m
)
SELECT dict_name, text, term, 200 * best[-1] / (m + n) AS similarity
FROM steps
WHERE i = m AND 16 * best[-1] >= 7 * (m + n)
