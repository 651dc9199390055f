-- Issue URLs of date-seeded sites from their first day through 2020-12-31.
SELECT site, CAST(d AS DATE) AS day,
       replace(replace(replace(url_template, '{yyyy}', strftime(d, '%Y')), '{MM}', strftime(d, '%m')), '{dd}', strftime(d, '%d')) AS url
FROM site_rules, generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2020-12-31', INTERVAL 1 DAY) g(d)
WHERE seed_kind = 'date' AND first_day IS NOT NULL
