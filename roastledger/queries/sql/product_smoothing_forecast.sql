-- uses: sales_fact, sku_key_match
WITH RECURSIVE sold AS (
    SELECT sku_index, (year(created_at) - 2015) * 12 + month(created_at) AS x, coalesce(sum(lbs), 0) AS y
    FROM sales_fact JOIN sku_key_match USING (sku_row_id) GROUP BY ALL
), smoothed AS (
    SELECT sku_index, min(x) AS x, 1::BIGINT AS points, arg_min(y, x) AS level, 0::DOUBLE AS trend
    FROM sold GROUP BY sku_index
    UNION ALL
    SELECT s.sku_index, s.x + 1, s.points + 1, 0.3 * coalesce(y, 0) + 0.7 * (s.level + s.trend) AS next_level,
           0.1 * (next_level - s.level) + 0.9 * s.trend
    FROM smoothed s LEFT JOIN sold ON sold.sku_index = s.sku_index AND sold.x = s.x + 1
    WHERE s.x < 32
)
SELECT sku_index, points, level, trend, level + trend AS forecast_lbs FROM smoothed WHERE x = 32
