-- uses: purchases, window_months
WITH cohorts AS (
    SELECT channel, cohort_end, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT c.channel, c.cohort_end, date_diff('month', c.cohort_end, m.month_end)::INT AS months_since,
       c.cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / c.cohort_size AS retention, coalesce(sum(lbs), 0) AS lbs
FROM cohorts c JOIN window_months m ON m.month_end >= c.cohort_end
LEFT JOIN purchases p ON p.channel = c.channel AND p.cohort_end = c.cohort_end AND p.month_end = m.month_end
GROUP BY c.channel, c.cohort_end, m.month_end, c.cohort_size
