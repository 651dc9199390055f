-- Units sold and selling SKUs per store, brand, class, season and day.
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end), days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), trail7 AS (SELECT s.sku_sk, s.store_sk, d.day_date, CAST(SUM(s.sale_qty) AS BIGINT) AS qty FROM pos_sales s JOIN days d ON s.sale_date >= d.day_date - 7 AND s.sale_date < d.day_date WHERE s.sku_sk IN (SELECT sku_sk FROM dim) GROUP BY s.sku_sk, s.store_sk, d.day_date), sales7 AS (SELECT t.store_sk, m.brand_code, m.big_class, m.product_year, m.product_quarter, t.day_date, CAST(SUM(t.qty) AS BIGINT) AS last_7days_sales_qty, COUNT(*) AS sku_count FROM trail7 t JOIN dim m ON m.sku_sk = t.sku_sk WHERE t.qty > 0 GROUP BY ALL)
SELECT * FROM sales7
