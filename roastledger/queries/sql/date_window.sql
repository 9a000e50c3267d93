-- uses: line_times
SELECT row_id, wall_time AS created_at, year(wall_time)::INT AS year, month(wall_time)::INT AS month
FROM line_times WHERE wall_time >= '2015-01-01' AND wall_time < '2017-09-01'
