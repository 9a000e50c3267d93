-- uses: sales_fact
SELECT *, CASE WHEN source <> 'Wholesale' THEN 'b2c' WHEN unit_type = 'Internal' THEN 'retail'
               ELSE 'b2b' END AS channel
FROM sales_fact WHERE source IN ('DTC', 'Retail', 'Wholesale')
