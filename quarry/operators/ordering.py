"""Ordered numbering and running sums without a single-partition window.

A window with no PARTITION BY moves the whole table into one task. Instead
the sort key is cut into range buckets (boundaries from a bounded sample, as
Spark's range partitioner does), each bucket is numbered by its own window,
and a small table of per-bucket totals gives every bucket its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Below this many rows one bucket is used; the window then runs in a single task.
SMALL_INPUT_ROWS = 200_000
# Sampled keys per bucket when choosing boundaries.
SAMPLES_PER_BUCKET = 64


def _key_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort key columns; a descending key (numeric only) is negated."""
    return [F.col(c) if asc else -F.col(c) for c, asc in order]


def _bucket_column(df: DataFrame, keys: list[Column], n_buckets: int | None) -> Column:
    n_rows = df.count()
    if n_buckets is None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_buckets = 1 if n_rows <= SMALL_INPUT_ROWS else min(4096, max(2, 4 * parallelism,
                                                                   n_rows // 2_000_000))
    if n_buckets <= 1 or n_rows == 0:
        return F.lit(0)
    fraction = min(1.0, SAMPLES_PER_BUCKET * n_buckets / n_rows)
    sample = [tuple(r) for r in df.select(*keys).sample(False, fraction, seed=17).collect()]
    sample.sort()
    if not sample:
        return F.lit(0)
    step = len(sample) / n_buckets
    bounds = sorted({sample[min(len(sample) - 1, int(step * i))] for i in range(1, n_buckets)})
    return _bounds_reached(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]), bounds)


def _bounds_reached(key: Column, bounds: list[tuple], start: int = 0) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, plus ``start``.

    A balanced tree of comparisons: a row takes one path through it, and the expression is as
    deep as the logarithm of the number of bounds.
    """
    if not bounds:
        return F.lit(start)
    middle = len(bounds) // 2
    bound = F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(bounds[middle])])
    return (F.when(key < bound, _bounds_reached(key, bounds[:middle], start))
            .otherwise(_bounds_reached(key, bounds[middle + 1:], start + middle + 1)))


def ordered_index(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "idx",
                  partition_by: Sequence[str] = (), start: int = 0,
                  n_buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) position of each row in ``order``.

    ``order`` lists (column, ascending) pairs and must be a total order (add a
    unique column last); order keys must be non-NULL. With ``partition_by``
    the numbering restarts in each partition. Costs one count, one bounded
    sample, one sort per bucket and a join to a table of bucket totals.
    """
    keys = _key_columns(order)
    part_keys = [F.col(p) for p in partition_by]
    bucket = _bucket_column(df, [*part_keys, *keys], n_buckets)
    b = "_bucket"
    tagged = df.withColumn(b, bucket)
    within = Window.partitionBy(b, *partition_by).orderBy(*keys)
    local = tagged.withColumn("_local", F.row_number().over(within) - 1)
    totals = tagged.groupBy(b, *partition_by).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = local.join(offsets, [b, *partition_by])
    return (out.withColumn(name, (F.col("_off") + F.col("_local") + F.lit(start)).cast("bigint"))
            .drop(b, "_local", "_off"))


def running_sums(df: DataFrame, order: Sequence[tuple[str, bool]], sums: Sequence[str],
                 inclusive: bool = True, n_buckets: int | None = None) -> DataFrame:
    """Add ``cum_<col>`` for each of ``sums``: the total over rows up to this one in ``order``.

    ``inclusive=False`` sums strictly earlier rows. Same bucket-and-offset
    plan as :func:`ordered_index`.
    """
    keys = _key_columns(order)
    bucket = _bucket_column(df, keys, n_buckets)
    b = "_bucket"
    tagged = df.withColumn(b, bucket)
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(b).orderBy(*keys).rowsBetween(Window.unboundedPreceding, frame_end)
    local = tagged
    for c in sums:
        local = local.withColumn(f"_loc_{c}", F.coalesce(F.sum(c).over(within), F.lit(0)))
    totals = tagged.groupBy(b).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(b, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                 for c in sums])
    out = local.join(offsets, b)
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    return out.drop(b, *[f"_loc_{c}" for c in sums], *[f"_off_{c}" for c in sums])


def dense_index(df: DataFrame, order_col: str, name: str = "idx") -> DataFrame:
    """Contiguous index from 0 in ascending ``order_col`` (a unique, non-NULL column)."""
    return ordered_index(df, [(order_col, True)], name=name)
