-- Kept links of pages fetched in 2019-2020, once per URL, minus URLs fetched earlier.
WITH links AS (
  SELECT p.page_id, p.site, CAST(p.pos AS INTEGER) AS pos, p.href,
         CASE WHEN starts_with(p.href, 'http://') OR starts_with(p.href, 'https://') THEN p.href
              ELSE (CASE WHEN r.link_cut IS NOT NULL AND strpos(p.url, r.link_cut) > 0
                         THEN substr(p.url, 1, strpos(p.url, r.link_cut) - 1)
                         ELSE regexp_extract(p.url, '^(.*/)', 1) END)
                   || (CASE WHEN r.link_drop IS NOT NULL AND starts_with(p.href, r.link_drop)
                            THEN substr(p.href, length(r.link_drop) + 1) ELSE p.href END) END AS resolved,
         (r.link_keep IS NULL OR starts_with(CASE WHEN r.link_drop IS NOT NULL AND starts_with(p.href, r.link_drop)
                            THEN substr(p.href, length(r.link_drop) + 1) ELSE p.href END, r.link_keep)) AS kept
  FROM (SELECT page_id, site, url, status, unnest(h) AS href, generate_subscripts(h, 1) AS pos
        FROM (SELECT *, regexp_extract_all(html, '<a (?:[^>]*?[\s"''])?href="([^"]*)"', 1) AS h FROM stored_pages)) p
  JOIN site_rules r ON r.site = p.site
  WHERE p.status = 200 AND p.site <> 'metro')
SELECT l.resolved AS url, MIN(l.page_id) AS first_page_id, COUNT(*) AS links
FROM links l JOIN stored_pages p ON p.page_id = l.page_id
WHERE l.kept AND p.fetched_at >= TIMESTAMP '2019-01-01' AND p.fetched_at < TIMESTAMP '2021-01-01'
  AND l.resolved NOT IN (SELECT url FROM stored_pages WHERE fetched_at < TIMESTAMP '2019-01-01')
GROUP BY l.resolved
