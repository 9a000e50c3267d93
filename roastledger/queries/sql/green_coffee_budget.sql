-- uses: origin_forecast, channel_split
WITH wanted AS (
    SELECT origin, month_index, sum(greatest(monthly_sales_forecast, 0)) AS forecast_lbs
    FROM origin_forecast GROUP BY ALL
), costs AS (
    SELECT origin, sum(cost * lbs) / sum(lbs) AS cost_per_lb
    FROM channel_split WHERE lbs > 0 AND cost IS NOT NULL GROUP BY ALL
)
SELECT *, forecast_lbs * cost_per_lb AS budget FROM wanted LEFT JOIN costs USING (origin)
