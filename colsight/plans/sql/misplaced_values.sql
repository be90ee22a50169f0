-- uses: classify_values, tallies, matches, spellings, terms
SELECT v.dataset, v.column_name, cell_value, m.semantic_type,
       min(home.column_name) AS likely_column, v.cells
FROM classify_values v
JOIN matches m USING (cell_value)
JOIN spellings USING (cell_value)
JOIN tallies home ON home.dataset = v.dataset AND home.semantic_type = m.semantic_type
WHERE v.semantic_type = 'OTHER' AND home.is_label
    AND NOT (m.semantic_type = 'BUILDING_CLASSIFICATION' AND len(words) = 1)
    AND NOT (m.semantic_type = 'PERSON_NAME'
        AND regexp_matches(cell_value, '^[A-Z]\.[\t-\r\x85\pZ]*[A-Z]\.'))
    AND (m.semantic_type = 'CITY_AGENCY'
            AND cell_value IN (SELECT term FROM terms WHERE dict_name = 'CITY_AGENCY')
        OR regexp_matches(
            ' ' || regexp_replace(upper(cell_value), '[\t-\r\x85\pZ]', ' ', 'g') || ' ',
            CASE m.semantic_type
                WHEN 'BUSINESS_NAME' THEN ' (ARCHITECT|ASSOC|CONSULT|DESIGN|ENGINEER)'
                    || '| (CO|CORP|GROUP|INC|LLC|LLP|LTD|PLLC|P\.?[CE]|R\.?A)[^\pL\pN_]'
                WHEN 'CITY_AGENCY' THEN ' (ADJUSTMENT|ADMIN|AGENCY|AUTHORITY|BD|BOARD|CENTER'
                    || '|COMMISSION|COUNCIL|DEPARTMENT|DEPT|LIBRARY|MANAGEMENT|OFFICE|SERVICE'
                    || '|(COMM|CORP|DEV|OFF)\.)(S|ISTRATION)?[^\pL\pN_]'
                WHEN 'COLLEGE_NAME' THEN ' (ACADEMY|COLLEGE|UNIVERSITY)[^\pL\pN_]'
                WHEN 'SCHOOL_NAME' THEN ' (ACAD|ACADEMIC|ACADEMY|CENTER|ELEMENTARY|HS|INSTITUTE|IS'
                    || '|JHS|MS|PREPARATORY|PS|SCH|SCHOOL)[^\pL\pN_]'
                WHEN 'STREET_NAME' THEN ' (AVENUE|AVE|BOULEVARD|BLVD|CIRCLE|CIR|COURT|CT|DRIVE|DR'
                    || '|HIGHWAY|HWY|PARK|PARKWAY|PKWY|ROAD|RD|SQUARE|SQ|STREET|ST|TRAIL|TRL'
                    || '|PLACE|PL) *$'
                ELSE ''
            END))
    AND [v.dataset, v.column_name] IN (SELECT [dataset, column_name] FROM tallies WHERE is_label)
GROUP BY ALL
