SELECT DISTINCT movie_id, genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre
      FROM movies
      WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
WHERE genre <> ''
