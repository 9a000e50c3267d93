-- uses: channel_summaries, revised_header, revised_detail
SELECT channel, year, month, origin, coalesce(sum(sales) FILTER (NOT revised), 0) AS sales_before,
       coalesce(sum(sales) FILTER (revised), 0) AS sales_after
FROM (
    SELECT *, false AS revised FROM channel_summaries
    UNION ALL
    SELECT *, true
    FROM (WITH sku_header AS (FROM revised_header), sku_detail AS (FROM revised_detail) FROM ({{channel_summaries}}))
)
GROUP BY ALL
