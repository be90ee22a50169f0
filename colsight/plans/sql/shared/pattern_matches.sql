-- Every distinct extracted value with each type that it matches by pattern or keyword.
-- uses: spellings
WITH read AS (
    SELECT *,
           regexp_replace(lowered, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
           list_transform(regexp_extract_all(cell_value, '\d+(\.\d+)?'),
                          lambda number: TRY_CAST(number AS DOUBLE)) AS numbers
    FROM spellings
), verdicts AS (
    SELECT cell_value,
           regexp_full_match(spaced, '\([+-]?(0|[1-9]\d*)(\.\d+)?, *[+-]?(0|[1-9]\d*)(\.\d+)?\)')
               AND numbers[1] <= 90 AND numbers[2] <= 180 AS LAT_LON_CORD,
           regexp_full_match(spaced, '(1|\+1)?(\d{3}|\(\d{3}|\(\d{3}\))[-./ ]?\d{3}[-./ ]?\d{4}')
               AS PHONE_NUMBER,
           regexp_full_match(spaced,
               '(http://|https://)?([a-z0-9]+(-[a-z0-9]+)*\.)+[\pL\pN_]{2,}(/[^ ]*)?') AS WEBSITE,
           regexp_full_match(cell_value, '\d{4,5}(-\d{3,4})?')
               AND trim(cell_value, '0-') != '' AND trim(cell_value, '9-') != '' AS ZIP_CODE,
           regexp_matches(spaced || ' ', '\d(th|st|rd)? +'
               || '(avenue|ave|boulevard|blvd|circle|cir|court|ct|drive|dr|highway|hwy|park|parkway'
               || '|pkwy|road|rd|square|sq|street|st|trail|trl)[^\pL\pN_]? ') AS ADDRESS,
           regexp_matches(spaced,
               '(avenue|ave|boulevard|blvd|circle|cir|court|ct|drive|dr|highway|hwy|park|parkway'
               || '|pkwy|road|rd|square|sq|street|st|trail|trl|place|pl) *$') AS STREET_NAME,
           regexp_matches(' ' || upper(cell_value) || ' ',
               'ARCHITECT|ASSOC|CONSULT|DESIGN|ENGINEER|[\t-\r\x85\pZ]'
               || '(CO|CORP|GROUP|INC|LLC|LLP|LTD|PLLC|P.?[CE]|R.?A)[.\t-\r\x85\pZ]')
               AS BUSINESS_NAME,
           regexp_matches(lowered, 'academic|academy|center|elementary|institute|preparatory|school'
               || '|sch-|(acad|is|jhs|ms|ps|sch) | hs') AS SCHOOL_NAME,
           regexp_matches(lowered, 'college|university|academy') AS COLLEGE_NAME,
           list_has_any(words, ['BEACH', 'FIELD', 'GARDEN', 'PARK', 'PARKWAY', 'PLAYGROUND',
                                'PLAZA', 'RINK', 'SQUARE', 'TRIANGLE']) AS PARK_PLAYGROUND
    FROM read
)
SELECT cell_value, semantic_type
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (cell_value)) INTO NAME semantic_type VALUE holds)
WHERE holds
