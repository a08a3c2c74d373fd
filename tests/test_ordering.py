"""Ordered numbering with many range buckets."""

from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_index, running_sums


def test_thousands_of_buckets(spark):
    df = spark.range(60_000).select((F.col("id") * 7919 % 60_013).alias("k"))
    got = [(r.k, r.idx) for r in ordered_index(df, [("k", True)], n_buckets=4096).collect()]
    assert sorted(got) == [(k, i) for i, k in enumerate(sorted(k for k, _ in got))]


def test_descending_keys_in_several_buckets(spark):
    df = spark.range(5_000).select((F.col("id") % 3).alias("part"), (F.col("id") * 7 % 100 / 4).alias("score"), "id")
    order = [("score", False), ("id", True)]
    rows = sorted(((r.part, -r.score, r.id) for r in df.collect()))
    got = ordered_index(df, order, partition_by=["part"], n_buckets=7).collect()
    starts = {part: [r[0] for r in rows].index(part) for part in range(3)}
    assert sorted((r.part, -r.score, r.id, r.idx) for r in got) == [(*r, i - starts[r[0]]) for i, r in enumerate(rows)]
    sums = {r.id: r.cum_one for r in running_sums(df.withColumn("one", F.lit(1)), order, ["one"], n_buckets=7).collect()}
    assert sums == {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: r[1:]))}
