-- uses: sighting_times, delivered_sighting_times
SELECT customer_id, wall_time AS first_seen, is_new
FROM (SELECT *, false AS is_new FROM sighting_times UNION ALL SELECT *, true FROM delivered_sighting_times)
WHERE customer_id IS NOT NULL AND wall_time >= '2015-01-01' AND wall_time < '2017-09-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY is_new, row_id) = 1
