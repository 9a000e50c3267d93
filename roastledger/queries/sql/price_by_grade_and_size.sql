-- uses: channel_split
SELECT channel,
       CASE WHEN geisha THEN 'geisha' WHEN microlot THEN 'microlot' WHEN NOT geisha THEN 'regular'
            ELSE 'undocumented' END AS grade,
       unit_lbs, count(*) AS fact_rows, sum(s.lbs) AS lbs, avg(unit_price) AS mean_unit_price,
       sum(unit_price * s.lbs) / sum(s.lbs) AS weighted_unit_price, median(unit_price) AS median_unit_price
FROM channel_split s WHERE s.lbs > 0 AND unit_price IS NOT NULL GROUP BY ALL
