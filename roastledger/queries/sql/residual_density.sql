-- uses: b2b_residuals
WITH spread AS (
    SELECT list(residual) AS sample, stddev_samp(residual) * count(*) ** -0.2 AS h,
           min(residual) - 3 * h AS low, max(residual) + 3 * h AS high
    FROM b2b_residuals HAVING h >= 1e-6
), grid AS (
    SELECT *, low + (high - low) * (place - 1) / 99 AS x
    FROM (SELECT *, unnest(range(1, 101)) AS place FROM spread)
)
SELECT place::INT AS grid_index, x,
       list_avg([exp(-0.5 * ((x - r) / h) ** 2) FOR r IN sample]) / (h * sqrt(2 * pi())) AS density
FROM grid
