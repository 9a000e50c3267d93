-- uses: unmatched_transactions
SELECT sku, reason, count(*) AS line_count, min(created_at) AS first_sold,
       max(created_at) AS last_sold, coalesce(sum(line_item_net_sales), 0) AS net_sales
FROM unmatched_transactions GROUP BY ALL
