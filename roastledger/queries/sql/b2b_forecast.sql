-- uses: forecast_months, b2b_regression_fits
SELECT month_index, month, growth.intercept + growth.slope * month_index AS predicted_customers,
       demand.intercept + demand.slope * predicted_customers AS monthly_sales_forecast
FROM forecast_months
JOIN b2b_regression_fits demand ON demand.model = 'lbs_on_customers'
JOIN b2b_regression_fits growth ON growth.model = 'customers_on_elapsed_month'
