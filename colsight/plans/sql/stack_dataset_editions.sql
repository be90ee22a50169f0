-- uses: unionable_datasets
WITH RECURSIVE links AS (
    SELECT dataset_a AS a, dataset_b AS b FROM unionable_datasets
    UNION SELECT dataset_b, dataset_a FROM unionable_datasets
), reach AS (
    SELECT a, b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), members AS (
    SELECT family, dataset, list_transform(
        column_names, lambda entry: regexp_replace(upper(entry), '[^\pL\pN]', '', 'g')) AS names
    FROM dataset_headers JOIN (SELECT a AS dataset, min(b) AS family FROM reach GROUP BY a)
    USING (dataset)
), layouts AS (
    SELECT family, list(name ORDER BY name) AS wanted
    FROM (SELECT DISTINCT family, unnest(names) AS name FROM members)
    WHERE name != ''
    GROUP BY family
), aligned AS (
    SELECT family, dataset, row_id, list_transform(
        wanted, lambda name: nullif(cells[list_position(names, name)], '')) AS aligned_cells
    FROM dataset_rows JOIN members USING (dataset) JOIN layouts USING (family)
)
SELECT *, min(row_id) OVER (PARTITION BY family, aligned_cells) AS first_row_id FROM aligned
