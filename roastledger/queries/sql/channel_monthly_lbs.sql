-- uses: dated_sales, window_months
SELECT s.channel, m.month_end, coalesce(sum(lbs), 0) AS lbs
FROM (SELECT channel, min(month_end) AS earliest, max(month_end) AS latest FROM dated_sales GROUP BY ALL) s
JOIN window_months m ON m.month_end BETWEEN earliest AND latest
LEFT JOIN dated_sales d ON d.channel = s.channel AND d.month_end = m.month_end
GROUP BY ALL
