SELECT split, count(*) AS n_rows, CAST(max(len(x)) AS INTEGER) AS dim, count(*) FILTER (WHERE y = 1) AS n_pos
FROM samples GROUP BY split
