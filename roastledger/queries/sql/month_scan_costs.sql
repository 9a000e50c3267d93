-- uses: line_times
-- A view does not show its files, so this holds for lines that are kept in one.
SELECT last_day(wall_time) AS month_end, count(*) AS lines,
       min(wall_time) AS earliest, max(wall_time) AS latest,
       1::BIGINT AS files, (SELECT count(*) FROM line_times) AS scanned_lines
FROM line_times WHERE wall_time IS NOT NULL GROUP BY month_end
