-- Audit status and label of every fetch.
SELECT page_id, url,
       CASE status WHEN 200 THEN 1 WHEN 403 THEN 2 WHEN 404 THEN 3 WHEN 301 THEN 4 ELSE 5 END AS status_no,
       CASE status WHEN 200 THEN '200_SUCCESS' WHEN 403 THEN '403_Forbidden' WHEN 404 THEN '404_NotFound'
                   WHEN 301 THEN '301_Redirect' ELSE 'Other_RequestError' END AS label,
       status = 200 AS to_extract, CAST(octet_length(encode(html)) AS BIGINT) AS html_bytes
FROM stored_pages
