-- uses: sighting_times
SELECT customer_id, row_id AS first_row_id, wall_time AS first_seen, last_day(wall_time) AS month_end
FROM sighting_times WHERE wall_time >= '2015-01-01' AND wall_time < '2017-09-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
