-- uses: read_sku_list_files
WITH latest AS (
    FROM read_sku_list_files WHERE sku IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY sku)
)
SELECT row_number() OVER (ORDER BY s.row_id NULLS LAST, d.row_id) AS row_id, s.row_id AS listed_row_id,
       coalesce(s.sku, d.sku) AS sku, coalesce(d.item_name, s.item_name) AS item_name
FROM sku_list s FULL JOIN latest d ON d.sku = s.sku
