-- Sentiment of each paper's latest stored articles by month of publication.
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
  FROM m),
latest AS (SELECT * FROM stored_pages WHERE status = 200
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
entries AS (SELECT unnest(TRY_CAST(json_extract(html, '$.data') AS JSON[])) AS e
            FROM stored_pages WHERE site = 'metro' AND status = 200 AND json_valid(html)),
listed AS (SELECT e->>'$.url' AS url,
                  min(TIMESTAMP '1970-01-01 08:00:00' + to_seconds(CAST(e->>'$.published' AS BIGINT))) AS public_time
           FROM entries GROUP BY 1),
dated AS (SELECT page_id, public_time FROM v UNION ALL
          SELECT l.page_id, e.public_time FROM latest l JOIN listed e USING (url) WHERE l.site = 'metro'),
mood AS (SELECT l.page_id,
                sum(((length(l.html) - length(replace(l.html, w.word, ''))) // length(w.word)) * w.weight) FILTER (WHERE w.polarity = 1) AS positive,
                sum(((length(l.html) - length(replace(l.html, w.word, ''))) // length(w.word)) * w.weight) FILTER (WHERE w.polarity = -1) AS negative
         FROM latest l, sentiment_words w GROUP BY 1),
sums AS (SELECT l.site, CAST(date_trunc('month', d.public_time) AS DATE) AS month, r.source, count(*) AS articles,
                sum(m.positive) AS positive, sum(m.negative) AS negative
         FROM latest l JOIN dated d USING (page_id) JOIN mood m USING (page_id) JOIN site_rules r USING (site)
         WHERE d.public_time IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN positive + negative <> 0 THEN round((positive - negative) / (positive + negative), 6) END AS polarity FROM sums
