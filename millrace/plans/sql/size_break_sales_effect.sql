-- Daily sales of style-colours with all core sizes in stock against those lacking some.
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end), days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), stock_days AS (SELECT i.sku_sk, i.stockorg_sk, d.day_date, i.stock_qty FROM stock_intervals i JOIN days d ON i.stock_date_begin <= d.day_date AND d.day_date < i.stock_date_end), active AS (SELECT stockorg_sk, main_size_org_code FROM store_orgs WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end AND status = '正常' AND org_flag = '1'), on_hand AS (SELECT sd.stockorg_sk, a.main_size_org_code, m.brand_code, m.category_code, m.big_class, m.product_year, m.product_quarter, m.gender, m.product_code, m.color_code, sd.day_date, CAST(SUM(sd.stock_qty) AS BIGINT) AS stock, list_sort(list(m.size_code)) AS sizes FROM stock_days sd JOIN active a ON a.stockorg_sk = sd.stockorg_sk JOIN dim m ON m.sku_sk = sd.sku_sk WHERE sd.stock_qty > 0 GROUP BY ALL), complete AS (SELECT o.*, r.size_code AS core_sizes, CASE WHEN r.size_code IS NULL THEN NULL ELSE len(list_filter(r.size_code, lambda x: NOT list_contains(o.sizes, x))) = 0 END AS is_fullsize FROM on_hand o JOIN size_rules r ON r.brand_code = o.brand_code AND r.category_code = o.category_code AND r.gender = o.gender AND r.main_size_org_code = o.main_size_org_code),
state AS (SELECT stockorg_sk, brand_code, product_code, color_code, day_date, bool_and(is_fullsize) AS is_full
          FROM complete WHERE is_fullsize IS NOT NULL GROUP BY ALL),
sold AS (SELECT s.store_sk, m.brand_code, m.product_code, m.color_code, s.sale_date, SUM(s.sale_qty) AS units
         FROM pos_sales s JOIN dim m ON m.sku_sk = s.sku_sk GROUP BY ALL),
skc_days AS (SELECT c.brand_code, CAST(date_trunc('month', c.day_date) AS DATE) AS month, c.is_full, COALESCE(s.units, 0) AS units
         FROM state c LEFT JOIN sold s ON s.store_sk = c.stockorg_sk AND s.brand_code = c.brand_code
          AND s.product_code = c.product_code AND s.color_code = c.color_code AND s.sale_date = c.day_date)
SELECT brand_code, month, COUNT(*) FILTER (is_full) AS full_days, COUNT(*) FILTER (NOT is_full) AS broken_days,
       CAST(COALESCE(SUM(units) FILTER (is_full), 0) AS BIGINT) AS full_units,
       CAST(COALESCE(SUM(units) FILTER (NOT is_full), 0) AS BIGINT) AS broken_units,
       AVG(units) FILTER (is_full) AS full_rate, AVG(units) FILTER (NOT is_full) AS broken_rate
FROM skc_days GROUP BY ALL
