WITH valid AS (
  SELECT r.* FROM ratings r
  WHERE r.rating IN (1, 2, 3, 4, 5) AND r.ts IS NOT NULL
    AND r.user_id IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)
    AND r.movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                              ORDER BY ts DESC, ingested_at DESC, rating DESC) AS rn FROM valid)
  WHERE rn = 1)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) FILTER (WHERE rating = 5) AS n_five
FROM latest GROUP BY movie_id
