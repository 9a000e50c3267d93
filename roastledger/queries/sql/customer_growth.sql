-- uses: counted_sightings, window_months
SELECT m.month_end, count(c.customer_id) AS new_customers,
       sum(count(c.customer_id)) OVER (ORDER BY m.month_end)::BIGINT AS customers
FROM window_months m LEFT JOIN counted_sightings c ON c.month_end = m.month_end
WHERE m.month_end BETWEEN (SELECT min(month_end) FROM counted_sightings)
                      AND (SELECT max(month_end) FROM counted_sightings)
GROUP BY m.month_end
