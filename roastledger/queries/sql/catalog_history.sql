-- uses: read_catalog_files
WITH files AS (
    SELECT feed, file_name, row_number() OVER (ORDER BY min(row_id))::INT AS revision
    FROM csv_records WHERE feed IN ('sku_header', 'sku_detail') GROUP BY feed, file_name
), revisions AS (
    SELECT 0 AS as_of UNION ALL SELECT revision FROM files
), sheets AS (
    SELECT d.*, revision, row_id AS precedence
    FROM read_catalog_files d JOIN csv_records USING (row_id, feed) JOIN files USING (feed, file_name)
    UNION ALL BY NAME SELECT *, 'sku_header' AS feed, 0 AS revision, -row_id AS precedence FROM sku_header
    UNION ALL BY NAME SELECT *, 'sku_detail' AS feed, 0 AS revision, -row_id AS precedence FROM sku_detail
), products AS (
    FROM (WITH sku_header AS (FROM sheets WHERE feed = 'sku_header') FROM ({{keyed_header}}))
    JOIN revisions ON revision <= as_of WHERE sku_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, sku_index ORDER BY revision = 0, precedence DESC) = 1
), coffees AS (
    FROM (WITH sku_detail AS (FROM sheets WHERE feed = 'sku_detail') FROM ({{parsed_detail}}))
    JOIN revisions ON revision <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, subclass ORDER BY revision = 0, precedence DESC) = 1
), states AS (
    SELECT sku_index, as_of, {
        sub_name: p.sub_name, origin: c.origin, roast_level: lower(c.roast_level),
        type: if(c.type = 'Evergreen' OR label = 'Blend', 'Evergreen', 'Seasonal'), blend: label,
        geisha: coalesce(c.type = 'Geisha', false), microlot: coalesce(c.type = 'Microlot', false),
        own_cost: own_cost
    } AS state
    FROM products p LEFT JOIN coffees c USING (as_of, subclass)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku_index ORDER BY as_of)
)
SELECT sku_index, row_number() OVER product::INT AS version, as_of AS valid_from,
       lead(as_of) OVER product AS valid_to, state.*
FROM states WINDOW product AS (PARTITION BY sku_index ORDER BY as_of)
