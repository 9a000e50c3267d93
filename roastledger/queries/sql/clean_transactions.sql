-- uses: lines_without_nan
SELECT * REPLACE (coalesce(price, line_item_net_sales / quantity) AS price)
FROM lines_without_nan WHERE quantity IS DISTINCT FROM 0
