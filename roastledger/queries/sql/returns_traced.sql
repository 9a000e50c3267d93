-- uses: sales_fact
WITH returned AS (
    SELECT customer_id, sku, created_at::DATE AS return_date, -sum(lbs) AS returned_lbs
    FROM sales_fact WHERE lbs < 0 GROUP BY ALL
)
SELECT customer_id, sku, return_date, returned_lbs, max(created_at::DATE) FILTER (lbs > 0) AS last_bought,
       (return_date - last_bought)::INT AS days_held, sum(lbs) AS balance_lbs
FROM returned JOIN sales_fact USING (customer_id, sku)
WHERE created_at::DATE <= return_date
GROUP BY customer_id, sku, return_date, returned_lbs
