WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
               if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM (
        SELECT *, row_id = min(row_id) OVER (PARTITION BY feed, file_name) AS is_header,
               if(is_header, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) AS text
        FROM csv_records
    )
), headers AS (
    SELECT feed, file_name, fields AS names,
           coalesce(CASE feed
               WHEN 'transactions' THEN fields @> ['created_at', 'sku', 'quantity', 'price',
                                                   'line_item_net_sales', 'source', 'unit_type']
               WHEN 'customers' THEN fields @> ['customer_id', 'created_at']
               WHEN 'sku_list' THEN fields[:2] @> ['sku', 'item_name']
               WHEN 'sku_header' THEN fields @> ['Category', 'Class', 'Subclass', 'Subclass Name']
               WHEN 'sku_detail' THEN fields @> ['Subclass', 'Origin (if not described)', 'Roast Level ',
                                                 'Type', 'Blend vs. Single', 'Green Cost/lb']
           END, false) AS accepted
    FROM split WHERE is_header
)
SELECT row_id, feed, file_name, names, fields, accepted,
       CASE WHEN is_header THEN 'header'
            WHEN NOT accepted THEN 'refused'
            WHEN coalesce(text, '') = '' THEN 'blank'
            WHEN fields IS NULL OR (feed <> 'sku_list' AND len(fields) > len(names)) THEN 'malformed'
            ELSE 'good' END AS status
FROM split JOIN headers USING (feed, file_name)
