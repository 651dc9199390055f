-- Warehouse units of each core size a store lacked on 2019-12-31.
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end), days AS (SELECT CAST(d AS DATE) AS day_date FROM generate_series(TIMESTAMP '2018-09-28', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) g(d)), stock_days AS (SELECT i.sku_sk, i.stockorg_sk, d.day_date, i.stock_qty FROM stock_intervals i JOIN days d ON i.stock_date_begin <= d.day_date AND d.day_date < i.stock_date_end), active AS (SELECT stockorg_sk, main_size_org_code FROM store_orgs WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end AND status = '正常' AND org_flag = '1'), on_hand AS (SELECT sd.stockorg_sk, a.main_size_org_code, m.brand_code, m.category_code, m.big_class, m.product_year, m.product_quarter, m.gender, m.product_code, m.color_code, sd.day_date, CAST(SUM(sd.stock_qty) AS BIGINT) AS stock, list_sort(list(m.size_code)) AS sizes FROM stock_days sd JOIN active a ON a.stockorg_sk = sd.stockorg_sk JOIN dim m ON m.sku_sk = sd.sku_sk WHERE sd.stock_qty > 0 GROUP BY ALL), complete AS (SELECT o.*, r.size_code AS core_sizes, CASE WHEN r.size_code IS NULL THEN NULL ELSE len(list_filter(r.size_code, lambda x: NOT list_contains(o.sizes, x))) = 0 END AS is_fullsize FROM on_hand o JOIN size_rules r ON r.brand_code = o.brand_code AND r.category_code = o.category_code AND r.gender = o.gender AND r.main_size_org_code = o.main_size_org_code),
needs AS (SELECT DISTINCT stockorg_sk AS store_sk, brand_code, product_code, color_code,
                 unnest(list_filter(core_sizes, lambda x: NOT list_contains(sizes, x))) AS size_code
          FROM complete WHERE is_fullsize = false AND day_date = DATE '2019-12-31'),
units AS (SELECT m.brand_code, m.product_code, m.color_code, m.size_code, sd.stockorg_sk, sum(sd.stock_qty) AS units
          FROM stock_days sd JOIN dim m ON m.sku_sk = sd.sku_sk
          JOIN store_orgs o ON o.stockorg_sk = sd.stockorg_sk AND o.status = '正常' AND o.org_flag = '2'
                           AND o.etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < o.etl_end
          WHERE sd.day_date = DATE '2019-12-31' AND sd.stock_qty > 0 GROUP BY ALL)
SELECT n.store_sk, n.brand_code, n.product_code, n.color_code, n.size_code,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS available, count(u.units) AS warehouses,
       first(u.stockorg_sk ORDER BY u.units DESC, u.stockorg_sk) AS best_source
FROM needs n LEFT JOIN units u USING (brand_code, product_code, color_code, size_code)
WHERE n.size_code IS NOT NULL GROUP BY ALL
