-- uses: channel_summaries, sku_dimension
WITH releases(release_no, stop) AS (VALUES (1, DATE '2017-01-01'), (2, DATE '2017-09-01'))
SELECT release_no, channel || '.csv' AS file_name,
       row_number() OVER (
           PARTITION BY release_no, channel ORDER BY year, month, origin, source, blend, roast_level, type
       ) AS record_no,
       [label FOR label IN [year::VARCHAR, month::VARCHAR, origin, source, blend, roast_level, type]
        IF label IS NOT NULL] AS labels,
       sales AS lbs, unit_price
FROM channel_summaries JOIN releases ON make_date(year, month, 1) < stop
UNION ALL
SELECT release_no, 'encoded_SKUs.csv',
       row_number() OVER (PARTITION BY release_no ORDER BY geisha IS NULL, sku_row_id),
       [coalesce(sku, '')], unit_lbs, NULL
FROM sku_dimension, releases
