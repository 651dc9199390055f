-- Documents whose text has more than 50 characters.
SELECT doc_id, CAST(length(text) AS INTEGER) AS n_chars FROM documents WHERE length(text) > 50
