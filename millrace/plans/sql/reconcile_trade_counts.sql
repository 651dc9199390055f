-- Deliveries, distinct and processed trades per registrar, 2019-2020.
SELECT tano, COUNT(*) AS delivered, COUNT(DISTINCT cserialno) AS distinct_trades,
       COUNT(DISTINCT CASE WHEN (CASE WHEN incflag = 1 AND bk_tradetype = '143' THEN CASE WHEN bonustype = '1' THEN 'cash_dividend' ELSE 'reinvested_dividend' END WHEN incflag = 1 THEN 'purchase' WHEN incflag = -1 THEN 'redemption' ELSE 'ignored' END) <> 'ignored' THEN cserialno END) AS processed,
       COUNT(*) - COUNT(DISTINCT cserialno) AS repeated
FROM fund_trades WHERE sk_confirmdate BETWEEN 20190101 AND 20201231 GROUP BY tano
