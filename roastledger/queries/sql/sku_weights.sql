-- uses: sku_key_match, inferred_origins
WITH coded AS (
    SELECT k.*, right(left(replace(k.sku, '.', ''), -2), 2) AS unit_code,
           CASE WHEN k.documented THEN s.item_name ELSE i.item_name END AS deciding_name
    FROM sku_key_match k
    JOIN sku_list s ON s.row_id = k.sku_row_id
    LEFT JOIN inferred_origins i ON i.sku_index IS NOT DISTINCT FROM k.sku_index
)
SELECT sku_row_id, sku, unit_code,
       CASE unit_code WHEN '01' THEN 0.15625 WHEN '05' THEN 5 WHEN '08' THEN 0.5 WHEN '10' THEN 0.625
                      WHEN '12' THEN 0.75 WHEN '50' THEN 0.3125 WHEN '70' THEN 0.4375
                      WHEN 'HB' THEN 0.75 WHEN 'WB' THEN 0.75
                      WHEN '25' THEN if(contains(deciding_name, 'lb'), 2.5, 0.15625) END::DOUBLE
           * if(length(sku_index) > 5 AND ends_with(sku_index, '4'), 4, 1) AS unit_lbs
FROM coded
