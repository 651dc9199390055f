-- Weighted positive and negative word counts of every fetched page.
WITH c AS (
  SELECT p.page_id, w.polarity, w.weight,
         (length(p.html) - length(replace(p.html, w.word, ''))) // length(w.word) AS n
  FROM stored_pages p, sentiment_words w WHERE p.status = 200),
s AS (SELECT page_id, coalesce(SUM(n * weight) FILTER (WHERE polarity = 1), 0) AS positive,
             coalesce(SUM(n * weight) FILTER (WHERE polarity = -1), 0) AS negative FROM c GROUP BY page_id)
SELECT page_id, CAST(positive AS DOUBLE) AS positive, CAST(negative AS DOUBLE) AS negative,
       CASE WHEN positive + negative = 0 THEN NULL ELSE (positive - negative) / (positive + negative) END AS polarity
FROM s
