-- Each value as spelled against every borough, neighborhood and car make.
-- uses: spellings, terms
SELECT dict_name, cell_value AS text, term
FROM spellings, terms
WHERE dict_name IN ('BOROUGH', 'NEIGHBORHOOD', 'CAR_MAKE')
