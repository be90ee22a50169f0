-- uses: extract_counts AS counted, profiled
SELECT * EXCLUDE (ordinal) FROM profiled
