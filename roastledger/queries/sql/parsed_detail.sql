SELECT *,
       CASE WHEN regexp_full_match(replace(cost, '$', ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(replace(cost, '$', '') AS DOUBLE) END AS own_cost,
       CASE WHEN contains(origin, ',') THEN 'Blend' WHEN origin IS NOT NULL THEN 'Single' END AS label
FROM sku_detail
