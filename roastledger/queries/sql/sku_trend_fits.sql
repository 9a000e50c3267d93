-- uses: sales_fact, window_months
WITH sold AS (
    SELECT sku, last_day(created_at) AS month_end, sum(lbs) AS lbs FROM sales_fact GROUP BY ALL
), pairs AS (
    SELECT s.sku, m.month_index AS x, coalesce(sold.lbs, 0) AS y
    FROM (SELECT sku, min(month_end) AS earliest, max(month_end) AS latest FROM sold GROUP BY ALL) s
    JOIN window_months m ON m.month_end BETWEEN earliest AND latest
    LEFT JOIN sold ON sold.sku = s.sku AND sold.month_end = m.month_end
)
SELECT sku, count(*) AS points, if(min(y) < max(y), regr_slope(y, x), 0) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 WHEN count(*) > 1 THEN 1 END AS r2
FROM pairs GROUP BY sku
