-- uses: dated_sales
WITH sold AS (
    SELECT channel, sku, month_end, sum(lbs) AS q, sum(price * quantity) / sum(lbs) AS p
    FROM dated_sales WHERE lbs > 0 AND price IS NOT NULL GROUP BY ALL
), compared AS (
    FROM (SELECT channel, sku, last_day(month_end + INTERVAL 1 YEAR) AS month_end, q AS q0, p AS p0 FROM sold)
    FULL JOIN sold USING (channel, sku, month_end)
)
SELECT channel, month_end, coalesce(sum(p0 * q0), 0) AS prior_revenue,
       coalesce(sum(q - q0) * sum(p0 * q0) FILTER (q > 0) / sum(q0) FILTER (q > 0), 0) AS volume_effect,
       coalesce(sum(p0 * (q - q0)), 0) - volume_effect AS mix_effect,
       coalesce(sum((p - p0) * q), 0) AS price_effect,
       coalesce(sum(p * q) FILTER (q0 IS NULL), 0) AS gained_skus,
       coalesce(-sum(p0 * q0) FILTER (q IS NULL), 0) AS lost_skus,
       coalesce(sum(p * q), 0) AS revenue
FROM compared WHERE month_end BETWEEN '2016-01-01' AND '2017-08-31'
GROUP BY channel, month_end
