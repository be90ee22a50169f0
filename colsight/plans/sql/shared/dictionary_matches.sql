-- Every distinct extracted value with each type that it matches by dictionary, and by which rule.
-- uses: spellings, terms, codes, detector_comparisons AS compared, similar_terms
WITH listed AS (
    SELECT dict_name || '/' || term FROM terms
), misspelled AS (
    SELECT dict_name || '/' || text FROM similar_terms
), makes AS (
    SELECT term FROM terms WHERE dict_name = 'CAR_MAKE'
), all_colors AS (
    SELECT cell_value
    FROM (SELECT cell_value, unnest(words) AS word FROM spellings)
    GROUP BY cell_value
    HAVING count(*) > 1 AND bool_and('COLOR/' || word IN (FROM listed))
), name_words AS (
    SELECT cell_value, upper(unnest(names)) AS word, len(names) AS total,
           generate_subscripts(names, 1) AS place
    FROM (SELECT cell_value,
                 regexp_extract_all(trim(cell_value, '[]+,/-._;'), '[\pL\pN_]+') AS names
          FROM spellings)
), all_names AS (
    SELECT cell_value
    FROM name_words
    GROUP BY cell_value
    HAVING bool_and(place = total AND 'LAST_NAME/' || word IN (FROM listed)
                    OR (place < total OR total = 1) AND 'FIRST_NAME/' || word IN (FROM listed))
), described AS (
    SELECT cell_value
    FROM spellings JOIN codes ON code = spellings.words[1]
    WHERE list_has_all(codes.words, spellings.words[2:])
), verdicts AS (
    SELECT cell_value,
        CASE WHEN 'CITY/' || stripped IN (FROM listed) THEN 'TERM' END AS CITY,
        CASE WHEN 'SUBJECT_IN_SCHOOL/' || trimmed IN (FROM listed) THEN 'TERM'
        END AS SUBJECT_IN_SCHOOL,
        CASE WHEN 'AREA_OF_STUDY/' || trimmed IN (FROM listed) THEN 'TERM' END AS AREA_OF_STUDY,
        CASE WHEN 'LOCATION_TYPE/' || trimmed IN (FROM listed) THEN 'TERM' END AS LOCATION_TYPE,
        CASE WHEN 'SCHOOL_LEVEL/' || trimmed IN (FROM listed) THEN 'TERM'
             WHEN 'SCHOOL_LEVEL/' || split_part(trimmed, ' ', 1) IN (FROM listed) THEN 'FIRST_WORD'
             WHEN 'SCHOOL_LEVEL/' || trimmed[strpos(trimmed, ' ') + 1:] IN (FROM listed) THEN 'REST'
        END AS SCHOOL_LEVEL,
        CASE WHEN 'CITY_AGENCY/' || cell_value IN (FROM listed) THEN 'TERM'
             WHEN regexp_matches(cell_value, 'ADJUSTMENT|ADMIN|AGENCY|AUTHORITY|BD|BOARD|CENTER'
                 || '|COMMISSION|COUNCIL|DEPARTMENT|DEPT|LIBRARY|MANAGEMENT|OFFICE|SERVICE'
                 || '|(COMM|CORP|DEV|OFF)\.') THEN 'KEYWORD'
        END AS CITY_AGENCY,
        CASE WHEN 'VEHICLE_TYPE/' || stripped IN (FROM listed) THEN 'TERM'
             WHEN list_has_any(regexp_extract_all(stripped, '[\pL\pN_]+'),
                 ['AMBULANCE', 'BUS', 'CAB', 'CONVERTIBLE', 'MOTORCYCLE', 'MOTORSCOOTER', 'SEDAN',
                  'TAXI', 'TRUCK', 'VAN', 'VEH', 'VEHICLE', 'WAGON']) THEN 'KEYWORD'
        END AS VEHICLE_TYPE,
        CASE WHEN 'COLOR/' || trimmed IN (FROM listed) THEN 'TERM'
             WHEN len(words) = 1 AND length(words[1]) = 4
                 AND 'COLOR/' || words[1][:2] IN (FROM listed)
                 AND 'COLOR/' || words[1][3:] IN (FROM listed) THEN 'HALVES'
             WHEN cell_value IN (FROM all_colors) THEN 'TOKENS'
        END AS COLOR,
        CASE WHEN len(words) = 1 THEN 'LONE_TOKEN'
             WHEN cell_value IN (FROM described) THEN 'DESCRIPTION'
        END AS BUILDING_CLASSIFICATION,
        CASE WHEN 'BOROUGH/' || trimmed IN (FROM listed) THEN 'TERM'
             WHEN trimmed IN ('K', 'M', 'Q', 'R', 'X') THEN 'LETTER'
             WHEN 'BOROUGH/' || trimmed IN (FROM misspelled) THEN 'FUZZY'
        END AS BOROUGH,
        CASE WHEN 'NEIGHBORHOOD/' || squashed IN (FROM listed) THEN 'TERM'
             WHEN 'NEIGHBORHOOD/' || squashed IN (FROM misspelled) THEN 'FUZZY'
        END AS NEIGHBORHOOD,
        CASE WHEN 'CAR_MAKE/' || stripped IN (FROM listed) THEN 'TERM'
             WHEN 'CAR_MAKE/' || split_part(stripped, ' ', 1) IN (FROM listed) THEN 'FIRST_WORD'
             WHEN contains(stripped, ' ') OR length(stripped) < 5 THEN NULL
             WHEN NOT EXISTS (FROM makes WHERE abs(length(term) - length(stripped)) <= 2) THEN NULL
             WHEN EXISTS (FROM makes WHERE contains(term, stripped)) THEN 'FRAGMENT'
             WHEN 'CAR_MAKE/' || stripped IN (FROM misspelled) THEN 'FUZZY'
        END AS CAR_MAKE,
        CASE WHEN regexp_matches(cell_value, '^[A-Z]\.[\t-\r\x85\pZ]*[A-Z]\.') THEN 'INITIALS'
             WHEN regexp_matches(cell_value, '^[A-Z]\.*[\t-\r\x85\pZ]*[A-Z]')
                 THEN IF('LAST_NAME/' || upper(words[-1]) IN (FROM listed), 'SURNAME', NULL)
             WHEN cell_value IN (FROM all_names) THEN 'NAMES'
        END AS PERSON_NAME
    FROM spellings
)
SELECT *
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (cell_value)) INTO NAME semantic_type VALUE matched_by)
