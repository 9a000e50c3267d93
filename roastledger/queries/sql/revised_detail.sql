-- uses: read_catalog_files
WITH latest AS (
    FROM read_catalog_files WHERE feed = 'sku_detail' AND subclass IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY subclass)
)
SELECT row_id, subclass, origin, roast_level, type, blend, cost FROM sku_detail ANTI JOIN latest USING (subclass)
UNION ALL
SELECT row_id, subclass, origin, roast_level, type, blend, cost FROM latest
