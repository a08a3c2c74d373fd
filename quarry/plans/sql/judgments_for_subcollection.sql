SELECT j.query_id, j.doc_name, j.relevance
FROM judgments j
WHERE j.doc_name IN (SELECT name FROM articles ORDER BY article_id LIMIT 100)
