-- uses: counted_sightings, sighting_times
SELECT customer_id, first_seen AS counted_at, earliest_at,
       date_diff('month', earliest_at, first_seen)::INT AS months_late,
       if(earliest_at < '2015-01-01', 'before_window', 'file_order') AS reason
FROM counted_sightings
JOIN (SELECT customer_id, min(wall_time) AS earliest_at FROM sighting_times GROUP BY ALL) USING (customer_id)
WHERE last_day(earliest_at) < month_end
