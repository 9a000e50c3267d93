-- uses: dated_sales, revised_header, revised_detail, revised_sku_list, read_transaction_files
WITH all_lines AS (
    SELECT * REPLACE (row_number() OVER () AS row_id)
    FROM (FROM transaction_lines UNION ALL BY NAME FROM read_transaction_files)
), revised_sales AS (
    WITH sku_header AS (FROM revised_header), sku_detail AS (FROM revised_detail),
         sku_list AS (FROM revised_sku_list), transaction_lines AS MATERIALIZED (FROM all_lines)
    FROM ({{dated_sales}})
)
SELECT channel, month_end,
       coalesce(sum(lbs) FILTER (NOT revised), 0) AS lbs_before,
       coalesce(sum(lbs) FILTER (revised), 0) AS lbs_after,
       coalesce(sum(lbs) FILTER (NOT documented AND NOT revised), 0) AS undocumented_lbs_before,
       coalesce(sum(lbs) FILTER (NOT documented AND revised), 0) AS undocumented_lbs_after
FROM (SELECT *, false AS revised FROM dated_sales UNION ALL BY NAME SELECT *, true AS revised FROM revised_sales)
GROUP BY ALL
