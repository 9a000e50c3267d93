-- uses: fits_by_cutoff, origin_monthly_series
WITH errors AS (
    SELECT channel, origin, month_index - cutoff AS horizon, cutoff_lbs - lbs AS naive_miss,
           demand_intercept + demand_slope * (growth_intercept + growth_slope * month_index) - lbs AS miss
    FROM fits_by_cutoff JOIN origin_monthly_series USING (channel, origin)
    WHERE points >= 12 AND month_index - cutoff BETWEEN 1 AND 12
)
SELECT channel, origin, horizon, count(*) AS forecasts, avg(abs(miss)) AS mae, avg(miss) AS bias,
       avg(abs(naive_miss)) AS naive_mae
FROM errors GROUP BY ALL
