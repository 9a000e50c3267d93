-- uses: costed_products
SELECT header_row_id, sku_index, origin, coalesce(own_cost, origin_mean, fallback) AS cost,
       CASE WHEN own_cost IS NOT NULL THEN 'given' WHEN origin_mean IS NOT NULL THEN 'origin_mean'
            WHEN fallback IS NOT NULL THEN 'fallback' ELSE 'none' END AS cost_source
FROM costed_products
