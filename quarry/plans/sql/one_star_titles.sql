SELECT DISTINCT m.title
FROM movies m
WHERE m.title IS NOT NULL
  AND EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id AND r.rating = 1)
ORDER BY m.title
LIMIT 10
