SELECT r.user_id, r.movie_id, r.rating, r.ts, r.ingested_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
            WHEN r.ts IS NULL THEN 'null_ts'
            WHEN r.user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL) THEN 'unknown_user'
            WHEN r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
       END AS reason
FROM ratings r
WHERE r.rating IS NULL OR r.rating NOT IN (1, 2, 3, 4, 5) OR r.ts IS NULL
   OR r.user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)
   OR r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
