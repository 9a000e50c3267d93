-- uses: channel_summaries
SELECT *, year = 2017 AND month = 8 AS restated FROM channel_summaries
