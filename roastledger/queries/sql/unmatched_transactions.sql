-- uses: analysed_lines, sales_fact
SELECT row_id, created_at, sku, quantity, line_item_net_sales,
       CASE WHEN sku IS NULL THEN 'no_sku'
            WHEN sku IN (SELECT sku FROM sku_list) THEN 'unknown_unit'
            ELSE 'not_listed' END AS reason
FROM analysed_lines WHERE row_id NOT IN (SELECT row_id FROM sales_fact)
