-- uses: request_values AS counted, profiled
SELECT column_name, * EXCLUDE (dataset, column_name) FROM profiled
