-- uses: inferred_origins, sku_key_match, sales_fact
SELECT *, row_number() OVER (ORDER BY lbs DESC, sku_index) AS priority
FROM (
    SELECT i.sku_index, i.item_name, i.origin, count(f.row_id) AS fact_rows,
           count(DISTINCT f.sku) AS skus_sold, coalesce(sum(f.lbs), 0) AS lbs
    FROM inferred_origins i
    JOIN sku_key_match k ON k.sku_index = i.sku_index
    LEFT JOIN sales_fact f ON f.sku_row_id = k.sku_row_id
    GROUP BY ALL
)
