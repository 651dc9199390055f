-- Each (tano, position)'s trades as one list ordered by date and serial.
WITH dd AS (SELECT * FROM fund_trades QUALIFY row_number() OVER (PARTITION BY tano, cserialno ORDER BY batchno DESC) = 1)
SELECT tano, sk_fundaccount, agencyno, sk_tradeaccount, bk_fundcode, sharetype, COUNT(*) AS n_trades,
       list({'confirm_date': CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE), 'cserialno': cserialno, 'incflag': incflag, 'shares': shares} ORDER BY CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE), cserialno, incflag, shares) AS trades
FROM dd GROUP BY ALL
