-- Week (Monday start), month and year anchors of each sale date.
SELECT sale_date, CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS DATE) AS week_anchor,
       make_date(year(sale_date), month(sale_date), 1) AS month_anchor, make_date(year(sale_date), 1, 1) AS year_anchor
FROM (SELECT DISTINCT sale_date FROM pos_sales)
