SELECT u.age, round(avg(r.rating), 1) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN members u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL
GROUP BY u.age
ORDER BY u.age NULLS FIRST
