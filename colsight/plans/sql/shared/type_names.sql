-- The 23 semantic types.
SELECT unnest([
    'ADDRESS', 'AREA_OF_STUDY', 'BOROUGH', 'BUILDING_CLASSIFICATION', 'BUSINESS_NAME', 'CAR_MAKE',
    'CITY', 'CITY_AGENCY', 'COLLEGE_NAME', 'COLOR', 'LAT_LON_CORD', 'LOCATION_TYPE',
    'NEIGHBORHOOD', 'PARK_PLAYGROUND', 'PERSON_NAME', 'PHONE_NUMBER', 'SCHOOL_LEVEL',
    'SCHOOL_NAME', 'STREET_NAME', 'SUBJECT_IN_SCHOOL', 'VEHICLE_TYPE', 'WEBSITE', 'ZIP_CODE'
]) AS semantic_type
