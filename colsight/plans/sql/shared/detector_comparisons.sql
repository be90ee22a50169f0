-- Each value, cleaned as its detector does, against every term that it might misspell.
-- uses: spellings, terms
SELECT dict_name, term,
       CASE dict_name WHEN 'BOROUGH' THEN trimmed WHEN 'CAR_MAKE' THEN stripped ELSE squashed END
           AS text
FROM spellings, terms
WHERE dict_name IN ('BOROUGH', 'NEIGHBORHOOD', 'CAR_MAKE')
