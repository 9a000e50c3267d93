-- uses: dated_sales
SELECT *, (revenue - green_cost) / nullif(costed_lbs, 0) AS margin_per_lb
FROM (
    SELECT channel, month_end, origin,
           coalesce(sum(lbs) FILTER (costed), 0) AS costed_lbs,
           coalesce(sum(lbs) FILTER (NOT costed), 0) AS uncosted_lbs,
           coalesce(sum(price * quantity) FILTER (costed), 0) AS revenue,
           coalesce(sum(cost * lbs) FILTER (costed), 0) AS green_cost
    FROM (SELECT *, quantity + price + cost IS NOT NULL AS costed FROM dated_sales)
    GROUP BY ALL
)
