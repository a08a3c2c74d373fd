WITH d AS (SELECT DISTINCT user_id, movie_id, rating, ts, ingested_at FROM ratings
           WHERE ts IS NOT NULL AND rating IS NOT NULL),
f AS (SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, rating,
             ingested_at > make_timestamp((ts + 604800) * 1000000) AS late FROM d)
SELECT day, count(*) FILTER (WHERE NOT late) AS n_on_time, count(*) FILTER (WHERE late) AS n_late,
       avg(rating) FILTER (WHERE NOT late) AS avg_on_time
FROM f GROUP BY day
