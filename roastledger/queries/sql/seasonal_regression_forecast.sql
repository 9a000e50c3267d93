-- uses: origin_monthly_series
WITH centred AS (
    SELECT *, avg(month_index) OVER season AS mean_index, avg(lbs) OVER season AS mean_lbs
    FROM origin_monthly_series
    WINDOW season AS (PARTITION BY channel, origin, month(month_end))
), slopes AS (
    SELECT channel, origin,
           sum((month_index - mean_index) * (lbs - mean_lbs)) / sum((month_index - mean_index) ** 2) AS slope
    FROM centred GROUP BY channel, origin HAVING count(*) >= 24
)
SELECT DISTINCT channel, origin, (36 + month(month_end))::INT AS month_index, slope,
       mean_lbs + slope * (36 + month(month_end) - mean_index) AS monthly_sales_forecast
FROM centred JOIN slopes USING (channel, origin)
