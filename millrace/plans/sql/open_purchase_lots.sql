-- Opening lot of each purchase with its cost basis.
WITH dd AS (SELECT * FROM fund_trades QUALIFY row_number() OVER (PARTITION BY tano, cserialno ORDER BY batchno DESC) = 1)
SELECT tano, cserialno AS oricserialno, CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE) AS regdate,
       CAST(coalesce(shares, 0) AS DECIMAL(18,2)) AS shares, CAST(coalesce(shares, 0) AS DECIMAL(18,2)) AS orishares,
       CAST(0 AS DECIMAL(18,2)) AS sharesofnocost, netvalue AS orinetvalue,
       CAST(CASE incomerule WHEN -1 THEN amount WHEN -2 THEN round(coalesce(shares, 0) * coalesce(netvalue, 1), 2) ELSE 0 END AS DECIMAL(18,2)) AS oricost
FROM dd WHERE (CASE WHEN incflag = 1 AND bk_tradetype = '143' THEN CASE WHEN bonustype = '1' THEN 'cash_dividend' ELSE 'reinvested_dividend' END WHEN incflag = 1 THEN 'purchase' WHEN incflag = -1 THEN 'redemption' ELSE 'ignored' END) = 'purchase'
