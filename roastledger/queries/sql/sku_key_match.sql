-- uses: catalog_build
WITH keyed AS (
    SELECT s.row_id AS sku_row_id, s.sku,
           coalesce(arg_max(c.sku_index, c.header_row_id), left(s.sku, 5)) AS sku_index
    FROM sku_list s
    LEFT JOIN (FROM catalog_build WHERE sku_index_length > 5) c ON starts_with(s.sku, c.sku_index)
    GROUP BY s.row_id, s.sku
)
SELECT k.*, coalesce(c.sku_index_length, 5) AS sku_index_length, c.origin IS NOT NULL AS documented
FROM keyed k LEFT JOIN catalog_build c ON k.sku_index = c.sku_index
