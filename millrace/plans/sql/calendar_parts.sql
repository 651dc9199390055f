-- Day, ISO weekday, ISO week, month and calendar year of each sale date.
SELECT sale_date, CAST(dayofmonth(sale_date) AS INTEGER) AS day, CAST(isodow(sale_date) AS INTEGER) AS weekday,
       CAST(weekofyear(sale_date) AS INTEGER) AS week, CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year
FROM (SELECT DISTINCT sale_date FROM pos_sales)
