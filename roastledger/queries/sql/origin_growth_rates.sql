-- uses: origin_monthly_series
SELECT channel, origin, month_end, lbs,
       (lbs + lag(lbs) OVER in_time + lag(lbs, 2) OVER in_time) / 3 AS moving_lbs,
       CASE WHEN lag(lbs, 12) OVER in_time > 0 THEN lbs / lag(lbs, 12) OVER in_time - 1 END AS yearly_growth,
       CASE WHEN sum(lbs) OVER in_channel > 0 THEN lbs / sum(lbs) OVER in_channel END AS channel_share
FROM origin_monthly_series
WINDOW in_time AS (PARTITION BY channel, origin ORDER BY month_end), in_channel AS (PARTITION BY channel, month_end)
