-- uses: dated_sales
SELECT channel, month_end, coalesce(sum(lbs), 0) AS fact_lbs,
       coalesce(sum(lbs) FILTER (complete), 0) AS summary_lbs,
       coalesce(sum(lbs) FILTER (NOT documented), 0) AS undocumented_lbs,
       coalesce(sum(lbs) FILTER (documented AND (roast_level IS NULL OR unit_price IS NULL)), 0) AS incomplete_lbs,
       coalesce(sum(lbs) FILTER (listing > 1), 0) AS doubled_lbs
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY sku_row_id) AS listing FROM dated_sales)
GROUP BY ALL
