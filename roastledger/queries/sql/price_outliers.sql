-- uses: dated_sales
WITH priced AS (
    SELECT row_id, sku_row_id, channel, sku_index, unit_price FROM dated_sales WHERE unit_price > 0
), usual AS (
    SELECT channel, sku_index, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_unit_price
    FROM priced GROUP BY ALL
)
SELECT *, if(unit_price > median_unit_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (channel, sku_index)
WHERE unit_price > 8 * median_unit_price OR unit_price < median_unit_price / 8
