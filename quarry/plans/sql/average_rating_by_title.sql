SELECT m.title, round(avg(r.rating), 1) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL AND m.title IS NOT NULL AND contains(m.title, '(1998)')
GROUP BY m.title
