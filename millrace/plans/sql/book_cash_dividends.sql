-- Zero-share income row of each cash dividend.
WITH dd AS (SELECT * FROM fund_trades QUALIFY row_number() OVER (PARTITION BY tano, cserialno ORDER BY batchno DESC) = 1)
SELECT tano, cserialno AS oricserialno, CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE) AS regdate, CAST(0 AS DECIMAL(18,2)) AS shares,
       CAST(coalesce(shares, 0) AS DECIMAL(18,2)) AS orishares, amount AS income, amount AS incmofnocost,
       CAST(0 AS DECIMAL(18,2)) AS oricost, netvalue AS orinetvalue
FROM dd WHERE (CASE WHEN incflag = 1 AND bk_tradetype = '143' THEN CASE WHEN bonustype = '1' THEN 'cash_dividend' ELSE 'reinvested_dividend' END WHEN incflag = 1 THEN 'purchase' WHEN incflag = -1 THEN 'redemption' ELSE 'ignored' END) = 'cash_dividend'
