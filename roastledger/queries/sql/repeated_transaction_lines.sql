-- uses: lines_without_nan
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, sku, count(*) AS copies,
       count(DISTINCT loaded_on) AS load_days
FROM lines_without_nan
GROUP BY created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id
HAVING count(*) > 1
