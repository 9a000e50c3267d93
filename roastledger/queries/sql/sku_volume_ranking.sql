-- uses: sales_fact
SELECT *, row_number() OVER ranked AS place, sum(lbs) OVER ranked / sum(lbs) OVER () AS cumulative_share
FROM (
    SELECT sku, sum(f.lbs) AS lbs, coalesce(sum(-f.lbs) FILTER (f.lbs < 0), 0) AS returned_lbs
    FROM sales_fact f GROUP BY sku
)
WHERE lbs > 0
WINDOW ranked AS (ORDER BY lbs DESC, sku)
