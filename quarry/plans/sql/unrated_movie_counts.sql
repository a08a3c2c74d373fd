WITH rated AS (
  SELECT r.user_id, count(DISTINCT r.movie_id) AS n_rated
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  GROUP BY r.user_id
)
SELECT u.user_id, coalesce(rated.n_rated, 0) AS n_rated,
       (SELECT count(*) FROM movies) - coalesce(rated.n_rated, 0) AS n_unrated
FROM members u LEFT JOIN rated ON u.user_id = rated.user_id
