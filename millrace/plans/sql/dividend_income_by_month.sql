-- Cash dividend income and reinvested shares per fund, class and month.
WITH dd AS (SELECT * FROM fund_trades QUALIFY row_number() OVER (PARTITION BY tano, cserialno ORDER BY batchno DESC) = 1), k AS (SELECT *, CASE WHEN incflag = 1 AND bk_tradetype = '143' THEN CASE WHEN bonustype = '1' THEN 'cash_dividend' ELSE 'reinvested_dividend' END WHEN incflag = 1 THEN 'purchase' WHEN incflag = -1 THEN 'redemption' ELSE 'ignored' END AS kind, CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM dd)
SELECT tano, bk_fundcode, sharetype, CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(coalesce(SUM(amount) FILTER (WHERE kind = 'cash_dividend'), 0) AS DECIMAL(18,2)) AS cash_income,
       CAST(coalesce(SUM(shares) FILTER (WHERE kind = 'reinvested_dividend'), 0) AS DECIMAL(18,2)) AS reinvested_shares,
       COUNT(*) AS dividends
FROM k WHERE kind IN ('cash_dividend', 'reinvested_dividend') GROUP BY ALL
