-- Exact distinct SKUs sold per store and month (the approximation must lie within 5%).
SELECT store_sk, CAST(date_trunc('month', sale_date) AS DATE) AS month, COUNT(DISTINCT sku_sk) AS skus, COUNT(*) AS lines
FROM pos_sales GROUP BY ALL
