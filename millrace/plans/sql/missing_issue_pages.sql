-- Seed URLs with no successful stored fetch, with the latest status seen.
WITH seeds AS (
  SELECT site, replace(replace(replace(url_template, '{yyyy}', strftime(d, '%Y')), '{MM}', strftime(d, '%m')), '{dd}', strftime(d, '%d')) AS url
  FROM site_rules, generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2020-12-31', INTERVAL 1 DAY) g(d)
  WHERE seed_kind = 'date' AND first_day IS NOT NULL
  UNION ALL
  SELECT site, replace(url_template, '{n}', lpad(CAST(n AS VARCHAR), CAST(greatest(length(CAST(n AS VARCHAR)), num_pad) AS INTEGER), '0'))
  FROM site_rules, generate_series(num_lo, num_hi) g(n) WHERE seed_kind = 'number'),
latest AS (SELECT url, status FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM stored_pages) WHERE rn = 1)
SELECT s.site, s.url, l.status AS last_status
FROM seeds s LEFT JOIN latest l ON l.url = s.url
WHERE s.url NOT IN (SELECT url FROM stored_pages WHERE status = 200)
