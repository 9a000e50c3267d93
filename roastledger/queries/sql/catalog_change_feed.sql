-- uses: dated_sales, shown_listings, revised_header, revised_detail, revised_sku_list
WITH revised_sales AS (
    WITH sku_header AS (FROM revised_header), sku_detail AS (FROM revised_detail),
         sku_list AS (FROM revised_sku_list)
    FROM ({{dated_sales}})
), revised_listings AS (
    WITH sku_header AS (FROM revised_header), sku_detail AS (FROM revised_detail),
         sku_list AS (FROM revised_sku_list)
    FROM ({{shown_listings}})
), unrevised AS (
    SELECT sku, true AS same FROM (FROM shown_listings INTERSECT FROM revised_listings)
), sides AS (
    SELECT *, 1 AS round_no, true AS now FROM dated_sales
    UNION ALL BY NAME SELECT *, 2 AS round_no, false AS now FROM dated_sales
    UNION ALL BY NAME SELECT *, 2 AS round_no, true AS now FROM revised_sales
)
SELECT round_no, channel, year(created_at)::INT AS year, month(created_at)::INT AS month, origin,
       CASE source WHEN 'DTC' THEN 'Online' WHEN 'Retail' THEN 'In Store' END AS source,
       blend, roast_level, type,
       CASE WHEN bool_and(now) THEN 'insert' WHEN bool_or(now) THEN 'update' ELSE 'delete' END AS change,
       count(*) FILTER (moved AND now) AS added_rows, count(*) FILTER (moved AND NOT now) AS removed_rows,
       sum(lbs) FILTER (now) AS sales, avg(unit_price) FILTER (now) AS unit_price
FROM (SELECT *, round_no = 1 OR same IS NULL AS moved FROM sides LEFT JOIN unrevised USING (sku))
WHERE complete GROUP BY ALL HAVING bool_or(moved)
