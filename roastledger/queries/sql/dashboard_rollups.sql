-- uses: dated_sales
SELECT channel, month_end, origin, blend, roast_level, type,
       count(*) AS fact_rows, sum(lbs) AS sales, avg(unit_price) AS unit_price
FROM dated_sales WHERE complete
GROUP BY CUBE (channel, month_end, origin, blend, roast_level, type)
HAVING count(*) > 0
