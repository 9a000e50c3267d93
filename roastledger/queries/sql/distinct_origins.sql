-- uses: catalog_build
SELECT blend, origin, count(*) AS products FROM catalog_build WHERE origin IS NOT NULL GROUP BY ALL
