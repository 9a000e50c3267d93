-- uses: channel_split, sku_key_match
SELECT s.*, last_day(s.created_at) AS month_end, k.sku_index, k.documented,
       s.origin IS NOT NULL AND s.blend IS NOT NULL AND s.roast_level IS NOT NULL
           AND s.type IS NOT NULL AND s.unit_price IS NOT NULL AND s.lbs IS NOT NULL AS complete
FROM channel_split s JOIN sku_key_match k ON k.sku_row_id = s.sku_row_id
