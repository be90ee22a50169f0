-- Every entry of every manifest.
SELECT manifest_name, generate_subscripts(names, 1) AS place, unnest(names) AS file_name
FROM (SELECT *, regexp_extract_all(file_text, '''([^'']*)''', 1) AS names FROM manifests)
