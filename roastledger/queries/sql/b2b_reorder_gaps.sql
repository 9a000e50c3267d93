-- uses: purchases
WITH gaps AS (
    SELECT *, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
    FROM (SELECT DISTINCT customer_id, created_at::DATE AS order_day FROM purchases WHERE channel = 'b2b')
)
SELECT customer_id, count(*) AS order_days, min(order_day) AS first_order, max(order_day) AS last_order,
       median(gap) AS median_gap, max(gap)::INT AS max_gap,
       (DATE '2017-09-01' - max(order_day))::INT AS days_silent
FROM gaps GROUP BY ALL
