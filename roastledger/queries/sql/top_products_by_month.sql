-- uses: dated_sales
SELECT channel, month_end,
       row_number() OVER (PARTITION BY channel, month_end ORDER BY lbs DESC, sku_index)::INT AS place,
       sku_index, lbs, skus_sold
FROM (
    SELECT channel, month_end, sku_index, coalesce(sum(lbs), 0) AS lbs, count(DISTINCT sku) AS skus_sold
    FROM dated_sales GROUP BY ALL
)
QUALIFY place <= 10
