-- uses: revised_header, revised_detail
SELECT sku_index, c.sub_name, origin, roast_level, type, blend, cost, geisha, microlot, is_new
FROM (WITH sku_header AS (FROM revised_header), sku_detail AS (FROM revised_detail) FROM ({{catalog_build}})) c
JOIN revised_header h ON h.row_id = c.header_row_id
WHERE sku_index IS NOT NULL
