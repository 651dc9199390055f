-- The size-availability report for run date 2020-01-01 (460 days).
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end), days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), trail7 AS (SELECT s.sku_sk, s.store_sk, d.day_date, CAST(SUM(s.sale_qty) AS BIGINT) AS qty FROM pos_sales s JOIN days d ON s.sale_date >= d.day_date - 7 AND s.sale_date < d.day_date WHERE s.sku_sk IN (SELECT sku_sk FROM dim) GROUP BY s.sku_sk, s.store_sk, d.day_date), stock_days AS (SELECT i.sku_sk, i.stockorg_sk, d.day_date, i.stock_qty FROM stock_intervals i JOIN days d ON i.stock_date_begin <= d.day_date AND d.day_date < i.stock_date_end), active AS (SELECT stockorg_sk, main_size_org_code FROM store_orgs WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end AND status = '正常' AND org_flag = '1'), on_hand AS (SELECT sd.stockorg_sk, a.main_size_org_code, m.brand_code, m.category_code, m.big_class, m.product_year, m.product_quarter, m.gender, m.product_code, m.color_code, sd.day_date, CAST(SUM(sd.stock_qty) AS BIGINT) AS stock, list_sort(list(m.size_code)) AS sizes FROM stock_days sd JOIN active a ON a.stockorg_sk = sd.stockorg_sk JOIN dim m ON m.sku_sk = sd.sku_sk WHERE sd.stock_qty > 0 GROUP BY ALL), complete AS (SELECT o.*, r.size_code AS core_sizes, CASE WHEN r.size_code IS NULL THEN NULL ELSE len(list_filter(r.size_code, lambda x: NOT list_contains(o.sizes, x))) = 0 END AS is_fullsize FROM on_hand o JOIN size_rules r ON r.brand_code = o.brand_code AND r.category_code = o.category_code AND r.gender = o.gender AND r.main_size_org_code = o.main_size_org_code), sales7 AS (SELECT t.store_sk, m.brand_code, m.big_class, m.product_year, m.product_quarter, t.day_date, CAST(SUM(t.qty) AS BIGINT) AS last_7days_sales_qty, COUNT(*) AS sku_count FROM trail7 t JOIN dim m ON m.sku_sk = t.sku_sk WHERE t.qty > 0 GROUP BY ALL), fsc AS (SELECT stockorg_sk AS store_sk, brand_code, big_class, product_year, product_quarter, day_date, COUNT(*) AS skc_count, COUNT(*) FILTER (WHERE is_fullsize) AS skc_fullsize_count FROM complete GROUP BY ALL), sos AS (SELECT t.sku_sk, t.store_sk, t.day_date, t.qty, sd.stock_qty FROM trail7 t JOIN stock_days sd ON sd.sku_sk = t.sku_sk AND sd.stockorg_sk = t.store_sk AND sd.day_date = t.day_date WHERE t.qty > 0 AND sd.stock_qty <= 0), soc AS (SELECT s.store_sk, m.brand_code, m.big_class, m.product_year, m.product_quarter, s.day_date, COUNT(*) AS sku_emptystock_count FROM sos s JOIN dim m ON m.sku_sk = s.sku_sk GROUP BY ALL),
merged AS (
  SELECT COALESCE(a.store_sk, b.store_sk) AS store_sk,
         COALESCE(a.brand_code, b.brand_code) AS brand_code,
         COALESCE(a.big_class, b.big_class) AS big_class,
         COALESCE(a.product_year, b.product_year) AS product_year,
         COALESCE(a.product_quarter, b.product_quarter) AS product_quarter,
         COALESCE(a.day_date, b.day_date) AS day_date,
         a.last_7days_sales_qty, a.sku_count, b.skc_count, b.skc_fullsize_count
  FROM sales7 a FULL OUTER JOIN fsc b
    ON a.store_sk = b.store_sk AND a.brand_code = b.brand_code AND a.big_class = b.big_class
   AND a.product_year = b.product_year AND a.product_quarter = b.product_quarter AND a.day_date = b.day_date
),
names AS (SELECT DISTINCT brand_code, brand_name FROM brand_names WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end),
mgrs AS (SELECT DISTINCT store_sk, manager_org_code FROM store_managers WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end)
SELECT m.brand_code, n.brand_name, m.store_sk, m.product_year, m.product_quarter, m.big_class,
       g.manager_org_code, m.last_7days_sales_qty, m.skc_fullsize_count, m.skc_count,
       c.sku_emptystock_count, m.sku_count, TIMESTAMP '2020-01-01 00:00:00' AS etl_time,
       CAST(NULL AS VARCHAR) AS reserved1, CAST(NULL AS VARCHAR) AS reserved2,
       CAST(NULL AS VARCHAR) AS reserved3, CAST(NULL AS VARCHAR) AS reserved4,
       CAST(NULL AS VARCHAR) AS reserved5, m.day_date
FROM merged m
LEFT JOIN soc c ON c.store_sk = m.store_sk AND c.brand_code = m.brand_code AND c.big_class = m.big_class
  AND c.product_year = m.product_year AND c.product_quarter = m.product_quarter AND c.day_date = m.day_date
JOIN names n ON n.brand_code = m.brand_code
JOIN mgrs g ON g.store_sk = m.store_sk
