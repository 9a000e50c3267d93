-- uses: b2b_residuals
WITH spread AS (
    SELECT list(residual) AS sample, max(residual) - min(residual) < 1e-6 AS flat,
           if(flat, -0.5, min(residual)) AS low, if(flat, 1, max(residual) - min(residual)) / 10 AS width
    FROM b2b_residuals HAVING count(*) > 0
)
SELECT bin::INT AS bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
       len([r FOR r IN sample IF if(flat, 6, least(floor((r - low) / width) + 1, 10)) = bin]) AS residuals,
       residuals / (len(sample) * width) AS density
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM spread)
