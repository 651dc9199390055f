-- Latest fetch of every URL and the number of fetches.
SELECT url, page_id, site, status, fetched_at, fetches FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM stored_pages) WHERE rn = 1
