-- uses: channel_monthly_lbs, customer_growth
SELECT month_end, lbs, customers, row_number() OVER (ORDER BY month_end)::DOUBLE AS elapsed_month
FROM channel_monthly_lbs LEFT JOIN customer_growth USING (month_end)
WHERE channel = 'b2b'
