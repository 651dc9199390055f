-- Redemptions with '0' for blank texts and 0 for missing numbers.
WITH r AS (SELECT *, '[\s\x0B\x{85}\p{Z}]*' AS blank FROM fund_trades WHERE incflag = -1)
SELECT CASE WHEN regexp_full_match(coalesce(tano, ''), blank) THEN '0' ELSE tano END AS tano,
       CASE WHEN regexp_full_match(coalesce(cserialno, ''), blank) THEN '0' ELSE cserialno END AS cserialno,
       CAST(strptime(CAST(sk_confirmdate AS VARCHAR), '%Y%m%d') AS DATE) AS effective_from,
       coalesce(shares, 0) AS shares, coalesce(amount, 0) AS amount, coalesce(netvalue, 0) AS netvalue,
       coalesce(incomerule, 0) AS incomerule,
       CASE WHEN regexp_full_match(coalesce(srcsys, ''), blank) THEN '0' ELSE srcsys END AS srcsys,
       CASE WHEN regexp_full_match(coalesce(batchno, ''), blank) THEN '0' ELSE batchno END AS batchno,
       CASE WHEN regexp_full_match(coalesce(bk_tradetype, ''), blank) THEN '0' ELSE bk_tradetype END AS bk_tradetype
FROM r
