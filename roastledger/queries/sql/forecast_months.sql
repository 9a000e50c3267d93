SELECT (36 + n)::INT AS month_index, strftime(make_date(2018, n, 1), '%b') AS month
FROM range(1, 13) months(n)
