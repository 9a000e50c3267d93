-- uses: sku_dimension
SELECT sku, list_sort(list((unit_lbs, origin, blend, roast_level, type))) AS listings
FROM sku_dimension GROUP BY sku
