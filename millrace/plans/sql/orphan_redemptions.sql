-- Redemptions of positions with no lot on or before their day.
WITH dd AS (SELECT * FROM fund_trades QUALIFY row_number() OVER (PARTITION BY tano, cserialno ORDER BY batchno DESC) = 1), k AS (SELECT *, CASE WHEN incflag = 1 AND bk_tradetype = '143' THEN CASE WHEN bonustype = '1' THEN 'cash_dividend' ELSE 'reinvested_dividend' END WHEN incflag = 1 THEN 'purchase' WHEN incflag = -1 THEN 'redemption' ELSE 'ignored' END AS kind, CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM dd)
SELECT r.tano, r.cserialno, r.sk_fundaccount, r.agencyno, r.sk_tradeaccount, r.bk_fundcode, r.sharetype,
       r.d AS confirm_date, r.shares
FROM k r WHERE r.kind = 'redemption' AND NOT EXISTS (
  SELECT 1 FROM k l WHERE l.kind IN ('purchase', 'reinvested_dividend') AND l.d <= r.d
   AND l.sk_fundaccount IS NOT DISTINCT FROM r.sk_fundaccount AND l.agencyno IS NOT DISTINCT FROM r.agencyno
   AND l.sk_tradeaccount IS NOT DISTINCT FROM r.sk_tradeaccount AND l.bk_fundcode IS NOT DISTINCT FROM r.bk_fundcode
   AND l.sharetype IS NOT DISTINCT FROM r.sharetype)
