-- SKCs in stock and full-size SKCs per store, brand, class, season and day.
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end), days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), stock_days AS (SELECT i.sku_sk, i.stockorg_sk, d.day_date, i.stock_qty FROM stock_intervals i JOIN days d ON i.stock_date_begin <= d.day_date AND d.day_date < i.stock_date_end), active AS (SELECT stockorg_sk, main_size_org_code FROM store_orgs WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end AND status = '正常' AND org_flag = '1'), on_hand AS (SELECT sd.stockorg_sk, a.main_size_org_code, m.brand_code, m.category_code, m.big_class, m.product_year, m.product_quarter, m.gender, m.product_code, m.color_code, sd.day_date, CAST(SUM(sd.stock_qty) AS BIGINT) AS stock, list_sort(list(m.size_code)) AS sizes FROM stock_days sd JOIN active a ON a.stockorg_sk = sd.stockorg_sk JOIN dim m ON m.sku_sk = sd.sku_sk WHERE sd.stock_qty > 0 GROUP BY ALL), complete AS (SELECT o.*, r.size_code AS core_sizes, CASE WHEN r.size_code IS NULL THEN NULL ELSE len(list_filter(r.size_code, lambda x: NOT list_contains(o.sizes, x))) = 0 END AS is_fullsize FROM on_hand o JOIN size_rules r ON r.brand_code = o.brand_code AND r.category_code = o.category_code AND r.gender = o.gender AND r.main_size_org_code = o.main_size_org_code), fsc AS (SELECT stockorg_sk AS store_sk, brand_code, big_class, product_year, product_quarter, day_date, COUNT(*) AS skc_count, COUNT(*) FILTER (WHERE is_fullsize) AS skc_fullsize_count FROM complete GROUP BY ALL)
SELECT * FROM fsc
