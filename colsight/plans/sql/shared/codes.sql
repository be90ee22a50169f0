-- Each building code with the words on its last line.
SELECT code, regexp_extract_all(coalesce(description, ''), '[\pL\pN_]+') AS words, line_no
FROM building_codes
WHERE code IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY code)
