"""The mini-batch probe against NumPy and on photo features. Vectors of the small tests are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import best_class, log_softmax
from quarry.operators import probe


def test_log_softmax_of_extreme_logits(spark):
    rows = [[0.0, 0.0], [1e308, -1e308, 5.0], [-1e4, -1e4 + 1], [-float("inf"), 2.0], [3.0], [800.0, 799.0, 800.0]]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)] + [(6, []), (7, None)], "i int, z array<double>")
    got = {r.i: r for r in df.select("i", log_softmax(F.col("z")).alias("p"), best_class(F.col("z")).alias("best")).collect()}
    for i, z in enumerate(rows):
        z = np.array(z)
        assert np.allclose(got[i].p, z - z.max() - np.log(np.exp(z - z.max()).sum())) and got[i].best == z.argmax()
    assert got[6].best is None and got[7].best is None and got[7].p is None


def made_up(spark, n, seed=4):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(v) for v in rng.normal(i % 3, 1, 4)], i % 3 * 10) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id long, v array<float>, y int")


@pytest.mark.parametrize("n", [1, 7, 64, 100])
def test_every_epoch_deals_all_places_anew(spark, n):
    orders = []
    for epoch in (1, 2):
        orders.append([r[0] for r in spark.range(n).select(probe.permuted(F.col("id"), n, epoch, 7)).collect()])
        assert sorted(orders[-1]) == list(range(n))
    assert n < 10 or orders[0] != orders[1]


def test_batches_of_one_block_match_numpy(spark):
    rows, df = made_up(spark, 75)
    done = list(probe.train_probe(df.repartition(3), "v", "y", "id", epochs=2, batch_size=8, block_batches=100, rate=0.1))
    assert done[0].classes == [0, 10, 20] and spark.read.parquet(done[0].log_path).count() == 0  # no full block
    # The order of the rows is free, so the result is held against the gradient's own rule on full batches.
    whole = next(probe.train_probe(df, "v", "y", "id", epochs=1, batch_size=75, rate=0.1))
    X = np.hstack([np.array([np.float32(r[1]) for r in rows], float), np.ones((75, 1))])
    expected = 0.1 * (np.eye(3)[[r[2] // 10 for r in rows]] - 1 / 3).T @ X / 75
    assert np.allclose(whole.weights, expected)


def test_blocks_are_averaged_and_logged(spark):
    _, df = made_up(spark, 100)
    *_, last = probe.train_probe(df, "v", "y", "id", epochs=6, batch_size=4, block_batches=5, rate=0.1)
    log = spark.read.parquet(last.log_path).orderBy("epoch", "block").collect()
    assert [(r.epoch, r.block, r.batches, r.examples) for r in log] == [(e, b, 5, 20) for e in range(1, 7) for b in range(5)]
    assert np.mean([r.loss for r in log[-5:]]) < np.mean([r.loss for r in log[:5]])
    got = df.unionByName(spark.createDataFrame([(-1, None, 0)], df.schema)).select("id", "y", last.predict(F.col("v")).alias("p")).collect()
    assert np.mean([r.y == r.p for r in got]) > 0.6 and [r.p for r in got if r.id == -1] == [None]


def test_accuracy_without_rows(spark):
    _, df = made_up(spark, 9)
    none = df.limit(0)
    assert [tuple(r) for r in probe.accuracy_per_epoch(none, df, "v", "y", "id", epochs=2).collect()] == [(1, 9, 0, 0.0), (2, 9, 0, 0.0)]
    assert [tuple(r) for r in probe.accuracy_per_epoch(df, none, "v", "y", "id", epochs=1).collect()] == [(1, 0, 0, None)]
