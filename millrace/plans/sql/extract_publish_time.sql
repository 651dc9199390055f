-- Publish time of each fetched page from the first date in its site's style.
WITH m AS (
  SELECT p.page_id, r.time_style,
         CASE r.time_style
           WHEN 'iso' THEN regexp_extract(p.html, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', ['y','mo','d'])
           WHEN 'cjk' THEN regexp_extract(p.html, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})', ['y','mo','d'])
           WHEN 'cjk_day' THEN regexp_extract(p.html, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', ['y','mo','d'])
         END AS ymd,
         CASE r.time_style
           WHEN 'slash' THEN regexp_extract(p.html, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', ['y','mo','d','h','mi','s'])
           WHEN 'minute' THEN regexp_extract(p.html, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})', ['y','mo','d','h','mi'])
         END AS ymdhms
  FROM stored_pages p JOIN site_rules r ON r.site = p.site
  WHERE p.status = 200 AND r.time_style <> 'epoch'),
v AS (
  SELECT page_id,
         CASE WHEN ymd IS NOT NULL AND ymd.y <> '' THEN
                TRY(make_timestamp(CAST(ymd.y AS BIGINT), CAST(ymd.mo AS BIGINT), CAST(ymd.d AS BIGINT), 0, 0, 0))
              WHEN ymdhms IS NOT NULL AND ymdhms.y <> '' THEN
                TRY(make_timestamp(CAST(ymdhms.y AS BIGINT), CAST(ymdhms.mo AS BIGINT), CAST(ymdhms.d AS BIGINT),
                                   CAST(ymdhms.h AS BIGINT), CAST(ymdhms.mi AS BIGINT),
                                   CAST(coalesce(nullif(ymdhms['s'], ''), '0') AS DOUBLE)))
         END AS public_time
  FROM m)
SELECT page_id, public_time, CASE WHEN public_time IS NULL THEN 8 END AS error_code FROM v
