-- uses: channel_monthly_lbs
SELECT channel, month(month_end)::INT AS month, count(*) AS observations, avg(lbs) AS mean_lbs
FROM channel_monthly_lbs GROUP BY ALL
