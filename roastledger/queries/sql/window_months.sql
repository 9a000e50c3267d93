SELECT last_day(DATE '2014-12-01' + to_months(n::INT)) AS month_end, n::INT AS month_index
FROM range(1, 33) months(n)
