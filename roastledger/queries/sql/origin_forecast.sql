-- uses: fits_by_cutoff, forecast_months
SELECT channel, origin, month_index, month,
       growth_intercept + growth_slope * month_index AS predicted_customers,
       demand_intercept + demand_slope * predicted_customers AS monthly_sales_forecast
FROM (FROM fits_by_cutoff QUALIFY cutoff = max(cutoff) OVER (PARTITION BY channel, origin))
JOIN forecast_months ON month_index > cutoff
