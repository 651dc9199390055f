-- Run-date parameters derived from each sale date.
SELECT sale_date, CAST(sale_date - 1 AS DATE) AS prev_day,
       CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS DATE) AS this_monday,
       CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) - 7 AS DATE) AS last_monday,
       CAST(sale_date - 60 AS DATE) AS back60,
       CAST(date_trunc('month', sale_date - 60) AS DATE) AS back60_month_start,
       CAST(year(sale_date - INTERVAL 25 MONTH) AS INTEGER) AS back25_year,
       CAST(month(sale_date - INTERVAL 25 MONTH) AS INTEGER) AS back25_month
FROM (SELECT DISTINCT sale_date FROM pos_sales)
