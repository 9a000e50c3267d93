-- uses: catalog_build, sku_key_match, inferred_origins, sku_weights
SELECT k.sku_row_id, k.sku, c.sub_name, if(k.documented, c.origin, i.origin) AS origin,
       c.roast_level, c.type, if(k.documented, c.blend, i.blend) AS blend,
       c.cost, c.geisha, c.microlot, w.unit_lbs
FROM sku_key_match k
JOIN sku_weights w ON w.sku_row_id = k.sku_row_id
LEFT JOIN (FROM catalog_build WHERE origin IS NOT NULL) c ON c.sku_index = k.sku_index
LEFT JOIN inferred_origins i ON i.sku_index IS NOT DISTINCT FROM k.sku_index
