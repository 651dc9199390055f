-- yyyyMMdd confirm-date numbers to dates and back.
SELECT sk_confirmdate, CAST(try_strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE) AS confirm_date,
       CAST(strftime(CAST(try_strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE), '%Y%m%d') AS INTEGER) AS back
FROM (SELECT DISTINCT sk_confirmdate FROM fund_trades)
