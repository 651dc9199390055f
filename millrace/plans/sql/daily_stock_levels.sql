-- Opening stock per SKU, store and day from validity intervals.
WITH days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), stock_days AS (SELECT i.sku_sk, i.stockorg_sk, d.day_date, i.stock_qty FROM stock_intervals i JOIN days d ON i.stock_date_begin <= d.day_date AND d.day_date < i.stock_date_end)
SELECT * FROM stock_days
