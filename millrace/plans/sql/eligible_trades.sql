-- Registrar 01 trades confirmed in 2019 whose fund has property 2.
SELECT * FROM fund_trades WHERE tano = '01' AND sk_confirmdate BETWEEN 20190101 AND 20191231 AND bk_fundcode IN (SELECT bk_fundcode FROM fund_products WHERE property = '2')
