-- uses: b2b_residuals
SELECT count(*) AS points, avg(residual) AS mu, stddev_pop(residual) AS sigma FROM b2b_residuals
