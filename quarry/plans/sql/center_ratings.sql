WITH valid AS (
  SELECT r.* FROM ratings r
  WHERE r.rating IN (1, 2, 3, 4, 5) AND r.ts IS NOT NULL
    AND r.user_id IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)
    AND r.movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)),
clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts DESC, ingested_at DESC, rating DESC) AS rn FROM valid)
  WHERE rn = 1),
train AS (SELECT * FROM clean WHERE ts < 1704067200),
test AS (SELECT * FROM clean WHERE ts >= 1704067200),
cen AS (
  SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_avg,
         rating - avg(rating) OVER (PARTITION BY user_id) AS centered
  FROM train)
SELECT user_id, movie_id, rating, user_avg, centered FROM cen
