-- uses: purchases, window_months
WITH spans AS (
    SELECT channel, min(month_end) AS earliest, max(month_end) AS latest FROM purchases GROUP BY ALL
), monthly AS (
    SELECT s.channel, m.month_end, count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT customer_id) FILTER (cohort_end = m.month_end) AS new_customers, sum(lbs) AS lbs
    FROM spans s JOIN window_months m ON m.month_end BETWEEN earliest AND latest
    LEFT JOIN purchases p ON p.channel = s.channel AND p.month_end = m.month_end
    GROUP BY ALL
)
SELECT * EXCLUDE (lbs), sum(new_customers) OVER (PARTITION BY channel ORDER BY month_end)::BIGINT AS customers,
       lbs / nullif(active_customers, 0) AS lbs_per_active
FROM monthly
