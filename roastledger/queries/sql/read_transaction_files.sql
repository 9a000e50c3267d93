-- uses: good_records
SELECT row_id, file_name, field['created_at'] AS created_at, field['sku'] AS sku,
       amounts[1] AS quantity, amounts[2] AS price, amounts[3] AS line_item_net_sales,
       field['source'] AS source, field['unit_type'] AS unit_type, field['customer_id'] AS customer_id
FROM (
    SELECT *, [
        if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(t AS DOUBLE), NULL)
        FOR t IN [field['quantity'], field['price'], field['line_item_net_sales']]
    ] AS amounts
    FROM good_records WHERE feed = 'transactions'
)
