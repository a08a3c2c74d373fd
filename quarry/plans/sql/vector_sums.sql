WITH e AS (SELECT split, y, unnest(x) AS v, unnest(range(len(x))) AS p FROM samples),
s AS (SELECT split, y, p, sum(v) AS sv FROM e GROUP BY split, y, p),
n AS (SELECT split, y, count(*) AS n FROM samples GROUP BY split, y)
SELECT n.split, n.y, n.n, list(sv ORDER BY p) AS x_sum, list(sv / n.n ORDER BY p) AS x_mean
FROM n JOIN s USING (split, y) GROUP BY n.split, n.y, n.n
