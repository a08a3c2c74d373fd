SELECT rating, count(*) AS n, coalesce(rating IN (1, 2, 3, 4, 5), false) AS valid
FROM ratings
GROUP BY rating
