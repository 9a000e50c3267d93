-- uses: b2b_monthly_series, b2b_regression_fits
SELECT month_end, lbs, customers, demand.intercept + demand.slope * customers AS fitted_lbs,
       lbs - fitted_lbs AS residual, growth.intercept + growth.slope * elapsed_month AS fitted_customers
FROM b2b_monthly_series
JOIN b2b_regression_fits demand ON demand.model = 'lbs_on_customers'
JOIN b2b_regression_fits growth ON growth.model = 'customers_on_elapsed_month'
WHERE customers IS NOT NULL
