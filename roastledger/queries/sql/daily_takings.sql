-- uses: lines_without_nan, date_window
WITH dated AS (
    SELECT l.*, w.created_at::DATE AS sale_date, coalesce(loaded_on - sale_date > 7, false) AS late
    FROM lines_without_nan l JOIN date_window w ON w.row_id = l.row_id
    WHERE quantity IS DISTINCT FROM 0
), kept AS (
    FROM dated
    QUALIFY late OR row_number() OVER (
        PARTITION BY late, created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id
    ) = 1
)
SELECT sale_date, source, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(line_item_net_sales) FILTER (NOT late), 0) AS net_sales,
       count(*) FILTER (late) AS late_lines
FROM kept GROUP BY ALL
