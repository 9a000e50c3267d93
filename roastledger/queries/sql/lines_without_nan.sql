SELECT * REPLACE (
    nullif(quantity, 'NaN'::DOUBLE) AS quantity,
    nullif(price, 'NaN'::DOUBLE) AS price,
    nullif(line_item_net_sales, 'NaN'::DOUBLE) AS line_item_net_sales
)
FROM transaction_lines
