-- uses: distinct_entries AS counted, typed
SELECT cell_value, value_type, integer_value, real_value, date_value::VARCHAR AS date_value
FROM typed
