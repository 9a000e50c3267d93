SELECT *,
       regexp_replace(category, outer_space, '', 'g') || regexp_replace(class, outer_space, '', 'g')
           || regexp_replace(subclass, outer_space, '', 'g') AS sku_index
FROM (SELECT *, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS outer_space FROM sku_header)
