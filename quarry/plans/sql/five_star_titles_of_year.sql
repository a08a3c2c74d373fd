SELECT DISTINCT m.title, m.genres
FROM movies m
WHERE m.title IS NOT NULL AND contains(m.title, '(2000)')
  AND EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id AND r.rating = 5)
ORDER BY m.title, m.genres
