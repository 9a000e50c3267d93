-- uses: keyed_header, parsed_detail
WITH checked AS (
    SELECT 'sku_header' AS sheet, row_id, [
        if(category IS NULL OR class IS NULL OR subclass IS NULL, 'incomplete_key', NULL),
        if(EXISTS (FROM keyed_header o WHERE o.sku_index = h.sku_index AND o.row_id < h.row_id),
           'repeated_key', NULL),
        if(EXISTS (FROM sku_detail o WHERE o.subclass IS NOT DISTINCT FROM h.subclass), NULL, 'no_detail')
    ] AS issues
    FROM keyed_header h
    UNION ALL
    SELECT 'sku_detail', row_id, [
        if(row_id > min(row_id) OVER (PARTITION BY subclass), 'repeated_subclass', NULL),
        if(EXISTS (FROM sku_header o WHERE o.subclass IS NOT DISTINCT FROM d.subclass), NULL, 'unused'),
        if(origin IS NULL, 'no_origin', NULL),
        if(cost IS NOT NULL AND own_cost IS NULL, 'bad_cost', NULL),
        if(blend <> label, 'blend_conflict', NULL)
    ]
    FROM parsed_detail d
)
FROM (SELECT sheet, row_id, unnest(issues) AS issue FROM checked) WHERE issue IS NOT NULL
