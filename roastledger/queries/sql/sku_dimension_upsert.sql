-- uses: revised_sku_list
SELECT d.* REPLACE (r.listed_row_id AS sku_row_id)
FROM (WITH sku_list AS (FROM revised_sku_list) FROM ({{sku_dimension}})) d
JOIN revised_sku_list r ON r.row_id = d.sku_row_id
