-- uses: keyed_header, parsed_detail
WITH pairs AS (
    SELECT h.row_id AS header_row_id, d.row_id AS detail_row_id, h.sku_index, h.category, h.class,
           h.subclass, h.sub_name, d.origin, d.roast_level, d.type AS sheet_type, d.label, d.own_cost
    FROM keyed_header h LEFT JOIN parsed_detail d ON h.subclass IS NOT DISTINCT FROM d.subclass
    QUALIFY row_number() OVER (PARTITION BY h.sku_index ORDER BY h.row_id, d.row_id) = 1
)
SELECT *,
       CASE WHEN origin IS NOT NULL THEN avg(own_cost) OVER (PARTITION BY origin) END AS origin_mean,
       CASE origin WHEN 'Guatemala, Brazil ' THEN 2.545 WHEN 'Yemen' THEN 6.81
                   WHEN 'Zambia' THEN 2.58 END::DOUBLE AS fallback
FROM pairs
