-- uses: dated_sales
SELECT channel, year(created_at)::INT AS year, month(created_at)::INT AS month, origin,
       CASE source WHEN 'DTC' THEN 'Online' WHEN 'Retail' THEN 'In Store' END AS source,
       blend, roast_level, type, sum(lbs) AS sales, avg(unit_price) AS unit_price
FROM dated_sales WHERE complete GROUP BY ALL
