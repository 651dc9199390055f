-- Sizes by sales and the share of core sizes, where each core-size rule applies.
WITH sold AS (
  SELECT m.brand_code, m.category_code, m.gender, o.main_size_org_code, m.size_code, CAST(SUM(s.sale_qty) AS BIGINT) AS units
  FROM pos_sales s
  JOIN sku_versions m ON m.sku_sk = s.sku_sk AND m.etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < m.etl_end
  JOIN store_orgs o ON o.stockorg_sk = s.store_sk AND o.etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < o.etl_end
   AND o.status = '正常' AND o.org_flag = '1'
  WHERE s.sale_date >= DATE '2018-09-28' AND s.sale_date < DATE '2020-01-01'
  GROUP BY ALL),
core AS (
  SELECT DISTINCT brand_code, category_code, gender, main_size_org_code, size
  FROM (SELECT *, unnest(size_code) AS size FROM size_rules) WHERE size IS NOT NULL),
sizes AS (
  SELECT s.*, c.size IS NOT NULL AS is_core FROM sold s LEFT JOIN core c ON c.brand_code = s.brand_code
   AND c.category_code = s.category_code AND c.gender = s.gender AND c.main_size_org_code = s.main_size_org_code AND c.size = s.size_code)
SELECT s.brand_code, s.category_code, s.gender, s.main_size_org_code,
       COALESCE((SELECT list(c.size ORDER BY c.size) FROM core c WHERE c.brand_code = s.brand_code
         AND c.category_code = s.category_code AND c.gender = s.gender AND c.main_size_org_code = s.main_size_org_code), []) AS core_sizes,
       list(s.size_code ORDER BY s.units DESC, s.size_code) AS sizes_by_sales, CAST(SUM(s.units) AS BIGINT) AS units,
       CAST(COALESCE(SUM(s.units) FILTER (is_core), 0) AS BIGINT) AS core_units,
       COALESCE(SUM(s.units) FILTER (is_core), 0) / NULLIF(SUM(s.units), 0) AS core_share
FROM sizes s GROUP BY ALL
