-- uses: analysed_lines, sku_dimension
SELECT l.row_id, d.sku_row_id, l.* EXCLUDE (row_id), d.* EXCLUDE (sku_row_id, sku),
       d.unit_lbs * l.quantity AS lbs, l.price / d.unit_lbs AS unit_price
FROM analysed_lines l JOIN sku_dimension d ON d.sku = l.sku
WHERE d.unit_lbs IS NOT NULL
