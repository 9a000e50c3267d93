-- uses: good_records
SELECT row_id, file_name, field['sku'] AS sku, coalesce(field['item_name'], 'Unknown') AS item_name
FROM good_records WHERE feed = 'sku_list'
