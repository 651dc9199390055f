-- SKU dimension rows valid on 2020-01-01.
WITH dim AS (SELECT * FROM sku_versions WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end)
SELECT sku_sk, brand_code, category_code, big_class, product_year, product_quarter, gender, product_code, color_code, size_code FROM dim
