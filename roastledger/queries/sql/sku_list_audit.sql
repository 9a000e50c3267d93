-- uses: catalog_build, sku_key_match, sku_weights, inferred_origins
SELECT row_id AS sku_row_id, 'null_sku' AS issue, sku FROM sku_list WHERE sku IS NULL
UNION
SELECT s.row_id, 'repeated_sku', s.sku FROM sku_list s
WHERE EXISTS (FROM sku_list o WHERE o.sku = s.sku AND o.row_id < s.row_id)
UNION
SELECT sku_row_id, 'unknown_unit', sku FROM sku_weights WHERE sku IS NOT NULL AND unit_lbs IS NULL
UNION
SELECT k.sku_row_id, 'shorter_prefix_won', k.sku
FROM sku_key_match k JOIN catalog_build c ON left(c.sku_index, 5) = left(k.sku, 5)
WHERE starts_with(k.sku, c.sku_index) AND length(c.sku_index) > length(k.sku_index)
UNION
SELECT k.sku_row_id, 'weight_from_sibling', k.sku
FROM sku_key_match k
JOIN sku_weights w ON w.sku_row_id = k.sku_row_id
JOIN sku_list s ON s.row_id = k.sku_row_id
JOIN inferred_origins i ON i.sku_index = k.sku_index
WHERE w.unit_code = '25' AND contains(coalesce(s.item_name, ''), 'lb') <> contains(i.item_name, 'lb')
