-- uses: sales_fact
SELECT row_id, sku_row_id, created_at, sku, origin, unit_lbs, lbs, unit_price FROM sales_fact
