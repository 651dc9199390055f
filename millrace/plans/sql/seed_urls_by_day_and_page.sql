-- Section pages 2 to 9 of every issue through 2020-12-31.
WITH days AS (
  SELECT site, link_cut, url_template,
         unnest(generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2020-12-31', INTERVAL 1 DAY)) AS d
  FROM site_rules WHERE seed_kind = 'date' AND first_day IS NOT NULL AND link_cut <> ''),
seeds AS (SELECT site, link_cut, CAST(d AS DATE) AS day,
                 replace(replace(replace(url_template, '{yyyy}', strftime(d, '%Y')), '{MM}', strftime(d, '%m')), '{dd}', strftime(d, '%d')) AS seed
          FROM days)
SELECT site, day, CAST(n AS INTEGER) AS n,
       split_part(seed, link_cut, 1) || link_cut || '_' || n || '.htm' AS url
FROM seeds, generate_series(2, 9) g(n) WHERE contains(seed, link_cut)
