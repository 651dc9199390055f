-- Top five TF-IDF keywords per document and their MD5.
WITH t AS (SELECT doc_id, lower(unnest(regexp_extract_all(coalesce(text, ''), '\p{L}+'))) AS token FROM documents),
n AS (SELECT doc_id, COUNT(*) AS n_tokens FROM t GROUP BY doc_id),
c AS (SELECT doc_id, token, COUNT(*) AS tf_n FROM t GROUP BY doc_id, token),
df AS (SELECT token, COUNT(*) AS df FROM c GROUP BY token),
nd AS (SELECT COUNT(*) AS n_docs FROM documents),
w AS (SELECT c.doc_id, c.token, CAST(printf('%.11e', c.tf_n / n.n_tokens * ln(nd.n_docs / df.df)) AS DOUBLE) AS w
      FROM c JOIN n USING (doc_id) JOIN df USING (token), nd),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY w DESC, token ASC) AS rk FROM w),
k AS (SELECT doc_id, string_agg(token, ',' ORDER BY rk) AS keywords FROM r WHERE rk <= 5 GROUP BY doc_id)
SELECT d.doc_id, coalesce(k.keywords, '') AS keywords, md5(coalesce(k.keywords, '')) AS keyword_md5
FROM documents d LEFT JOIN k USING (doc_id)
