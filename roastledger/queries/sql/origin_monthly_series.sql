-- uses: dated_sales, window_months
WITH spans AS (
    SELECT channel, origin, min(month_end) AS earliest, max(month_end) AS latest FROM dated_sales GROUP BY ALL
), monthly AS (
    SELECT s.channel, s.origin, m.month_end, m.month_index, coalesce(sum(lbs), 0) AS lbs
    FROM spans s JOIN window_months m ON m.month_end BETWEEN earliest AND latest
    LEFT JOIN dated_sales d ON d.channel = s.channel AND d.origin = s.origin AND d.month_end = m.month_end
    GROUP BY ALL
)
SELECT *, sum(lbs) OVER (PARTITION BY channel, origin ORDER BY month_end) AS running_lbs FROM monthly
