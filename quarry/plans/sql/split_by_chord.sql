WITH e AS (
  SELECT shape_name, arg_min(x, (x, y)) AS lx, arg_min(y, (x, y)) AS ly,
         arg_max(x, (x, y)) AS rx, arg_max(y, (x, y)) AS ry
  FROM shapes GROUP BY shape_name),
s AS (
  SELECT p.shape_name, p.x, p.y, e.lx, e.ly, e.rx, e.ry,
         (e.rx - e.lx) * (p.y - e.ly) - (e.ry - e.ly) * (p.x - e.lx) AS side
  FROM shapes p JOIN e USING (shape_name))
SELECT shape_name, any_value(lx) AS left_x, any_value(ly) AS left_y,
       any_value(rx) AS right_x, any_value(ry) AS right_y,
       count(*) FILTER (WHERE side > 0) AS n_above, count(*) FILTER (WHERE side < 0) AS n_below,
       arg_max(x, (side, -x, -y)) FILTER (WHERE side > 0) AS far_above_x,
       arg_max(y, (side, -x, -y)) FILTER (WHERE side > 0) AS far_above_y,
       arg_max(x, (-side, -x, -y)) FILTER (WHERE side < 0) AS far_below_x,
       arg_max(y, (-side, -x, -y)) FILTER (WHERE side < 0) AS far_below_y
FROM s GROUP BY shape_name
