-- uses: good_records
SELECT row_id, feed, field['Category'] AS category, field['Class'] AS class,
       field['Subclass'] AS subclass, field['Subclass Name'] AS sub_name
FROM good_records WHERE feed = 'sku_header'
UNION ALL BY NAME
SELECT row_id, feed, field['Subclass'] AS subclass, field['Origin (if not described)'] AS origin,
       field['Roast Level '] AS roast_level, field['Type'] AS type,
       field['Blend vs. Single'] AS blend, field['Green Cost/lb'] AS cost
FROM good_records WHERE feed = 'sku_detail'
