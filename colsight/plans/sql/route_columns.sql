SELECT dataset, column_name, string_split(CASE
    WHEN name ~ '.*(FIRST|LAST).*' AND name ~ '.*NAME.*' THEN 'PERSON_NAME ADDRESS BUSINESS_NAME'
    WHEN name ~ '.*(DBA|BUSINESS.*NAME|NAME.*BUSINESS).*' THEN 'BUSINESS_NAME ADDRESS'
    WHEN name ~ '.*(PHONE|FAX).*' THEN 'PHONE_NUMBER'
    WHEN name ~ '.*ADDRESS.*' AND name !~ '.*(ZIP|CITY|STREET.*NAME|NAME.*STREET).*'
        THEN 'ADDRESS BUSINESS_NAME STREET_NAME'
    WHEN name ~ '.*STR.*' AND name !~ '.*ADDRESS.*' THEN 'STREET_NAME ADDRESS'
    WHEN name ~ '.*CITY.*'
        THEN 'CITY BOROUGH NEIGHBORHOOD ZIP_CODE STREET_NAME ADDRESS PHONE_NUMBER'
    WHEN name ~ '.*NEIGHBORHOOD.*' THEN 'CITY BOROUGH NEIGHBORHOOD'
    WHEN name ~ '.*(LAT.*LON|LON.*LAT|LOCATION).*' THEN 'LAT_LON_CORD'
    WHEN name ~ '.*ZIP.*' THEN 'ZIP_CODE'
    WHEN name ~ '.*BORO.*' THEN 'BOROUGH CITY NEIGHBORHOOD'
    WHEN name ~ '.*(SCHOOL|ORG).*' AND name ~ '.*NAME.*' OR name = 'SCHOOL'
        THEN 'SCHOOL_NAME PARK_PLAYGROUND ADDRESS COLLEGE_NAME'
    WHEN name ~ '.*COLOR.*' THEN 'COLOR'
    WHEN name ~ '.*(MAKE|MODEL).*' THEN 'CAR_MAKE COLOR'
    WHEN name ~ '.*AGENCY.*' THEN 'CITY_AGENCY'
    WHEN name ~ '.*INTEREST.*' THEN 'AREA_OF_STUDY'
    WHEN name ~ '.*(SUBJECT|COURSE).*' THEN 'SUBJECT_IN_SCHOOL'
    WHEN name ~ '.*(LEVEL|SCHOOL.*TYPE|TYPE.*SCHOOL).*' THEN 'SCHOOL_LEVEL'
    WHEN name ~ '.*(UNIVERSITY|COLLEGE).*' THEN 'COLLEGE_NAME'
    WHEN name ~ '.*WEBSITE.*' THEN 'WEBSITE'
    WHEN name ~ '.*CLASSIFICATION.*' THEN 'BUILDING_CLASSIFICATION'
    WHEN name ~ '.*VEHICLE.*' AND name ~ '.*TYPE.*' THEN 'VEHICLE_TYPE CAR_MAKE'
    WHEN name ~ '.*PREM.*' AND name ~ '.*TYP.*' AND name ~ '.*DESC.*' THEN 'LOCATION_TYPE'
    WHEN name ~ '.*PARK.*' THEN 'PARK_PLAYGROUND SCHOOL_NAME'
    WHEN name ~ '.*MI.*' THEN 'PERSON_NAME'
    WHEN name ~ '.*LANDMARK.*' THEN 'COLLEGE_NAME STREET_NAME LOCATION_TYPE PARK_PLAYGROUND'
    ELSE ''
END, ' ').list_filter(lambda candidate: candidate != '') AS candidates
FROM (
    SELECT DISTINCT dataset, column_name, replace(upper(column_name), chr(10), ' ') AS name
    FROM column_values
)
