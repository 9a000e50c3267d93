-- uses: lines_without_nan, line_times, unmatched_transactions
SELECT source,
       CASE WHEN wall_time IS NULL THEN 'invalid_time'
            WHEN wall_time < '2015-01-01' OR wall_time >= '2017-09-01' THEN 'outside_window'
            WHEN quantity = 0 THEN 'zero_quantity'
            WHEN reason IS NOT NULL THEN 'unmatched'
            WHEN source IN ('DTC', 'Retail', 'Wholesale') THEN 'used'
            ELSE 'no_channel' END AS outcome,
       count(*) AS line_count, count(*) - count(price) AS null_prices,
       count(*) - count(quantity) AS null_quantities, count(*) FILTER (quantity < 0) AS return_lines,
       coalesce(sum(line_item_net_sales), 0) AS net_sales
FROM lines_without_nan JOIN line_times USING (row_id)
LEFT JOIN (SELECT row_id, reason FROM unmatched_transactions) USING (row_id)
GROUP BY ALL
