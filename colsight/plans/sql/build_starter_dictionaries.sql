-- uses: truth
WITH held AS (
    SELECT DISTINCT truth.dataset, truth.column_name AS name, labels[1] AS label,
           upper(regexp_replace(cell_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS term
    FROM column_values v
    JOIN truth ON upper(v.dataset) = truth.dataset AND upper(v.column_name) = truth.column_name
    WHERE len(labels) = 1
), fed AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS labelled_columns,
           CASE
               WHEN label IN ('CITY', 'NEIGHBORHOOD', 'BOROUGH', 'COLOR', 'CAR_MAKE', 'CITY_AGENCY',
                              'AREA_OF_STUDY', 'SUBJECT_IN_SCHOOL', 'SCHOOL_LEVEL', 'VEHICLE_TYPE',
                              'LOCATION_TYPE') THEN label
               WHEN label != 'PERSON_NAME' OR (name LIKE '%FIRST%' AND name LIKE '%LAST%') THEN NULL
               WHEN name LIKE '%FIRST%' THEN 'FIRST_NAME'
               WHEN name LIKE '%LAST%' THEN 'LAST_NAME'
           END AS dict_name
    FROM held
    WHERE regexp_matches(term, '[\pL\pN]')
        AND term NOT IN ('N/A', 'NA', 'NAN', 'NONE', 'NULL', 'TBD', 'UNKNOWN', 'UNSPECIFIED')
)
SELECT dict_name, term, count(*) AS column_count, count(DISTINCT dataset) AS dataset_count,
       labelled_columns, dataset_count >= 2 AND 5 * column_count > 2 * labelled_columns AS accepted
FROM fed
WHERE dict_name IS NOT NULL
GROUP BY dict_name, term, labelled_columns
