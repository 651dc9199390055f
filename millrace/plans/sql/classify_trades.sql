-- Class of every delivery.
SELECT tano, cserialno, batchno, CASE WHEN incflag = 1 AND bk_tradetype = '143' THEN CASE WHEN bonustype = '1' THEN 'cash_dividend' ELSE 'reinvested_dividend' END WHEN incflag = 1 THEN 'purchase' WHEN incflag = -1 THEN 'redemption' ELSE 'ignored' END AS kind FROM fund_trades
