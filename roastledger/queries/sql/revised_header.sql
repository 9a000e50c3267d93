-- uses: keyed_header, read_catalog_files
WITH latest AS (
    FROM (WITH sku_header AS (FROM read_catalog_files WHERE feed = 'sku_header') FROM ({{keyed_header}}))
    WHERE sku_index IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY sku_index)
), merged AS (
    SELECT row_id AS place, row_id, category, class, subclass, sub_name
    FROM keyed_header ANTI JOIN latest USING (sku_index)
    UNION ALL
    SELECT (SELECT min(h.row_id) FROM keyed_header h WHERE h.sku_index = d.sku_index),
           row_id, category, class, subclass, sub_name
    FROM latest d
)
SELECT row_number() OVER (ORDER BY place NULLS LAST, merged.row_id) AS row_id,
       category, class, subclass, sub_name, place IS NULL AS is_new
FROM merged
