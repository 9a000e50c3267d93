-- uses: b2b_monthly_series
WITH pairs AS (
    SELECT 'lbs_on_customers' AS model, lbs AS y, customers AS x
    FROM b2b_monthly_series WHERE customers IS NOT NULL
    UNION ALL
    SELECT 'customers_on_elapsed_month', customers, elapsed_month
    FROM b2b_monthly_series WHERE customers IS NOT NULL
), fitted AS (
    SELECT model, count(y) AS points,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) WHEN count(y) > 0 THEN 0 END AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM (VALUES ('lbs_on_customers'), ('customers_on_elapsed_month')) models(model)
    LEFT JOIN pairs USING (model) GROUP BY model
)
SELECT model, points, slope, intercept, avg((y - intercept - slope * x) ** 2) AS mse,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) WHEN points > 1 THEN 1 END AS r2
FROM fitted LEFT JOIN pairs USING (model) GROUP BY model, points, slope, intercept
