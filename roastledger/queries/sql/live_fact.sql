-- uses: sales_fact, channel_split
SELECT f.row_id, f.sku_row_id, f.created_at, f.sku, f.customer_id, s.channel, f.origin,
       f.quantity, f.lbs, f.unit_price
FROM sales_fact f LEFT JOIN channel_split s USING (row_id, sku_row_id)
