WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friendships),
d AS (SELECT node_id, count(*) AS degree
      FROM (SELECT a AS node_id FROM e UNION ALL SELECT b FROM e) GROUP BY node_id)
SELECT node_id, degree FROM d ORDER BY degree DESC, node_id LIMIT 1
