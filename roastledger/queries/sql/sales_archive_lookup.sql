-- uses: lines_without_nan, line_times
WITH requests(request_no, start, stop) AS (
    VALUES (1, DATE '2016-04-01', DATE '2016-05-01'), (2, DATE '2016-12-24', DATE '2017-01-03'),
           (3, DATE '2015-01-01', DATE '2017-09-01')
), asked AS (
    SELECT *, wall_time >= start AND wall_time < stop AS inside
    FROM lines_without_nan JOIN line_times USING (row_id), requests
)
SELECT request_no, last_day(loaded_on) AS loaded_month, count(*) AS segment_lines,
       min(wall_time) AS earliest, max(wall_time) AS latest,
       count(*) FILTER (inside) AS line_count,
       coalesce(sum(line_item_net_sales) FILTER (inside), 0) AS net_sales
FROM asked GROUP BY 1, 2
HAVING bool_or(last_day(wall_time) >= start AND date_trunc('month', wall_time) < stop)
