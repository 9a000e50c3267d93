-- uses: origin_monthly_series, customer_growth
SELECT c.channel, c.origin, c.month_index AS cutoff, c.lbs AS cutoff_lbs, count(*) AS points,
       if(count(*) > 1, regr_slope(customers, p.month_index), 0) AS growth_slope,
       avg(customers) - growth_slope * avg(p.month_index) AS growth_intercept,
       if(min(customers) < max(customers), regr_slope(p.lbs, customers), 0) AS demand_slope,
       avg(p.lbs) - demand_slope * avg(customers) AS demand_intercept
FROM origin_monthly_series c
JOIN origin_monthly_series p ON p.channel = c.channel AND p.origin = c.origin AND p.month_end <= c.month_end
JOIN customer_growth g ON g.month_end = p.month_end
GROUP BY c.channel, c.origin, c.month_index, c.lbs
