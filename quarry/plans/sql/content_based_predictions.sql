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
  FROM train),
mg AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE genre <> ''),
prof AS (
  SELECT t.user_id, mg.genre, avg(t.rating) - any_value(m.mean) AS score
  FROM train t JOIN mg USING (movie_id)
  JOIN (SELECT user_id, avg(rating) AS mean FROM train GROUP BY user_id) m USING (user_id)
  GROUP BY t.user_id, mg.genre)
SELECT t.user_id, t.movie_id, t.rating, coalesce(p.pred, 2.5) AS prediction
FROM test t LEFT JOIN (
  SELECT t2.user_id, t2.movie_id, avg(coalesce(pr.score, 0.0)) AS pred
  FROM test t2 JOIN mg ON mg.movie_id = t2.movie_id
  LEFT JOIN prof pr ON pr.user_id = t2.user_id AND pr.genre = mg.genre
  GROUP BY t2.user_id, t2.movie_id) p USING (user_id, movie_id)
