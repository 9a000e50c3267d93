-- uses: dated_sales
SELECT *, sum(lbs) OVER (PARTITION BY channel, month_end ORDER BY days_after_close) AS known_lbs
FROM (
    SELECT channel, month_end, greatest(loaded_on - month_end, 0)::INT AS days_after_close,
           count(*) AS fact_rows, coalesce(sum(lbs), 0) AS lbs
    FROM dated_sales WHERE loaded_on IS NOT NULL GROUP BY ALL
)
