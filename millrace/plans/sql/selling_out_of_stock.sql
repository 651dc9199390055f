-- Selling SKUs with a stock row at or below zero that day.
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end), days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), trail7 AS (SELECT s.sku_sk, s.store_sk, d.day_date, CAST(SUM(s.sale_qty) AS BIGINT) AS qty FROM pos_sales s JOIN days d ON s.sale_date >= d.day_date - 7 AND s.sale_date < d.day_date WHERE s.sku_sk IN (SELECT sku_sk FROM dim) GROUP BY s.sku_sk, s.store_sk, d.day_date), stock_days AS (SELECT i.sku_sk, i.stockorg_sk, d.day_date, i.stock_qty FROM stock_intervals i JOIN days d ON i.stock_date_begin <= d.day_date AND d.day_date < i.stock_date_end), sos AS (SELECT t.sku_sk, t.store_sk, t.day_date, t.qty, sd.stock_qty FROM trail7 t JOIN stock_days sd ON sd.sku_sk = t.sku_sk AND sd.stockorg_sk = t.store_sk AND sd.day_date = t.day_date WHERE t.qty > 0 AND sd.stock_qty <= 0)
SELECT * FROM sos
