-- uses: channel_split
SELECT c.channel, count(s.row_id) AS fact_rows
FROM (VALUES ('b2c'), ('b2b'), ('retail')) c(channel) LEFT JOIN channel_split s USING (channel)
GROUP BY ALL
