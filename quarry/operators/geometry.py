"""Planar geometry over point clouds: chord split and convex hulls.

A single shape may hold a large share of all points, so no step puts a
whole shape into one task: extreme points come from partial-combined
aggregates, points strictly inside the quadrilateral of extremes are
dropped by a column filter, and the hull is built in two levels, first per
(shape, salt bucket) and then per shape over the few partial hull
vertices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points per salt bucket of one shape in the first hull level.
POINTS_PER_BUCKET = 50_000

HULL_SCHEMA = "shape_name string, vertex_no int, x double, y double"
PARTIAL_SCHEMA = "shape_name string, x double, y double"


def _cross(ox, oy, ax, ay, bx, by):
    return (ax - ox) * (by - oy) - (ay - oy) * (bx - ox)


def chord_extremes(points: DataFrame) -> DataFrame:
    """Per shape: leftmost (smallest x, then y) and rightmost (largest x, then y) points and the point count."""
    return (points.groupBy("shape_name")
            .agg(F.min(F.struct("x", "y")).alias("_l"), F.max(F.struct("x", "y")).alias("_r"),
                 F.count("*").alias("_n"))
            .select("shape_name", F.col("_l.x").alias("left_x"), F.col("_l.y").alias("left_y"),
                    F.col("_r.x").alias("right_x"), F.col("_r.y").alias("right_y"), "_n"))


def split_by_chord(points: DataFrame) -> DataFrame:
    """Per shape: chord ends, points above and below the chord, and the farthest point on each side."""
    pts = points.select("shape_name", "x", "y")
    ends = chord_extremes(pts)
    side = _cross(F.col("left_x"), F.col("left_y"), F.col("right_x"), F.col("right_y"),
                  F.col("x"), F.col("y"))
    j = pts.join(ends, "shape_name").withColumn("_side", side)
    above = F.max(F.when(F.col("_side") > 0, F.struct(F.col("_side"), -F.col("x"), -F.col("y"),
                                                      F.col("x").alias("px"), F.col("y").alias("py"))))
    below = F.max(F.when(F.col("_side") < 0, F.struct(-F.col("_side"), -F.col("x"), -F.col("y"),
                                                      F.col("x").alias("px"), F.col("y").alias("py"))))
    out = (j.groupBy("shape_name", "left_x", "left_y", "right_x", "right_y")
           .agg(F.count_if(F.col("_side") > 0).alias("n_above"),
                F.count_if(F.col("_side") < 0).alias("n_below"),
                above.alias("_a"), below.alias("_b")))
    return out.select("shape_name", "left_x", "left_y", "right_x", "right_y", "n_above", "n_below",
                      F.col("_a.px").alias("far_above_x"), F.col("_a.py").alias("far_above_y"),
                      F.col("_b.px").alias("far_below_x"), F.col("_b.py").alias("far_below_y"))


def hull_ring(xs: np.ndarray, ys: np.ndarray) -> list[tuple[float, float]]:
    """Closed counter-clockwise ring of strict hull vertices, starting at the largest (x, y).

    Andrew's monotone chain; collinear points are dropped. One distinct
    point gives a one-point ring; collinear points give start, end, start.
    """
    pts = sorted(set(zip(xs.tolist(), ys.tolist())))
    if len(pts) == 1:
        return [pts[0]]

    def chain(seq):
        out = []
        for p in seq:
            while len(out) >= 2 and _cross(*out[-2], *out[-1], *p) <= 0:
                out.pop()
            out.append(p)
        return out

    lower = chain(pts)
    upper = chain(reversed(pts))
    ring = lower[:-1] + upper[:-1]
    start = ring.index(max(ring))
    ring = ring[start:] + ring[:start]
    return ring + [ring[0]]


def _partial_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    ring = hull_ring(pdf["x"].to_numpy(), pdf["y"].to_numpy())
    verts = ring[:-1] if len(ring) > 1 else ring
    return pd.DataFrame({"shape_name": pdf["shape_name"].iloc[0],
                         "x": [p[0] for p in verts], "y": [p[1] for p in verts]})


def _final_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    ring = hull_ring(pdf["x"].to_numpy(), pdf["y"].to_numpy())
    return pd.DataFrame({"shape_name": pdf["shape_name"].iloc[0],
                         "vertex_no": np.arange(1, len(ring) + 1, dtype=np.int32),
                         "x": [p[0] for p in ring], "y": [p[1] for p in ring]})


def convex_hulls(points: DataFrame, points_per_bucket: int = POINTS_PER_BUCKET) -> DataFrame:
    """The 2-D convex hull of every shape as a closed counter-clockwise ring (see :func:`hull_ring`)."""
    pts = points.select("shape_name", "x", "y").distinct()
    chord = split_by_chord(pts)
    sizes = chord_extremes(pts).select("shape_name", "_n")
    corners = chord.join(sizes, "shape_name")
    # Corners of the quadrilateral left -> below -> right -> above; a missing side reuses the chord end.
    lx, ly, rx, ry = (F.col(c) for c in ("left_x", "left_y", "right_x", "right_y"))
    bx, by = F.coalesce("far_below_x", "right_x"), F.coalesce("far_below_y", "right_y")
    ax, ay = F.coalesce("far_above_x", "left_x"), F.coalesce("far_above_y", "left_y")
    x, y = F.col("x"), F.col("y")
    inside = ((_cross(lx, ly, bx, by, x, y) > 0) & (_cross(bx, by, rx, ry, x, y) > 0)
              & (_cross(rx, ry, ax, ay, x, y) > 0) & (_cross(ax, ay, lx, ly, x, y) > 0))
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(points_per_bucket)))
    candidates = (pts.join(corners, "shape_name").where(~inside)
                  .withColumn("_salt", F.pmod(F.xxhash64("x", "y"), n_buckets))
                  .select("shape_name", "_salt", "x", "y"))
    partial = (candidates.groupBy("shape_name", "_salt")
               .applyInPandas(lambda pdf: _partial_hull(pdf), PARTIAL_SCHEMA))
    return partial.groupBy("shape_name").applyInPandas(_final_hull, HULL_SCHEMA)
