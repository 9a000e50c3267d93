-- uses: dated_sales
SELECT *, min(month_end) OVER (PARTITION BY channel, customer_id) AS cohort_end
FROM dated_sales WHERE quantity > 0 AND customer_id IS NOT NULL
