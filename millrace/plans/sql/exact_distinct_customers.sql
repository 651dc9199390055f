-- Exact distinct customers per fund and month (the approximation must lie within 5%).
SELECT bk_fundcode, CAST(date_trunc('month', CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month, COUNT(DISTINCT customerid) AS customers, COUNT(*) AS trades
FROM fund_trades GROUP BY ALL
