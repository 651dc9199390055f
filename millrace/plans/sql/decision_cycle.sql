-- Weekly decision cycle (Monday start): anchor, previous anchor, length.
SELECT sale_date, CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS DATE) AS anchor,
       CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) - 7 AS DATE) AS prev_anchor, 7 AS cycle_days
FROM (SELECT DISTINCT sale_date FROM pos_sales)
