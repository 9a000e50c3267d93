-- uses: costed_products
SELECT header_row_id, detail_row_id, sku_index, length(sku_index)::INT AS sku_index_length,
       category, class, subclass, sub_name, origin, lower(roast_level) AS roast_level,
       CASE WHEN sheet_type = 'Evergreen' OR label = 'Blend' THEN 'Evergreen' ELSE 'Seasonal' END AS type,
       label AS blend, coalesce(own_cost, origin_mean, fallback) AS cost,
       coalesce(sheet_type = 'Geisha', false) AS geisha,
       coalesce(sheet_type = 'Microlot', false) AS microlot
FROM costed_products
