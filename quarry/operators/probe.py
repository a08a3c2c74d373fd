"""A linear softmax probe on frozen feature vectors, trained by mini-batch descent inside Spark tasks.

Rows are numbered once. Every epoch deals them anew by a permutation of these numbers, so each
batch has exactly its size, however the table is partitioned. A block of batches is one group:
it descends batch by batch from the weights that the epoch starts with, and the epoch ends with
the mean of the blocks' weights. Blocks run in parallel and never meet in one task.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import best_class, log_softmax
from quarry.operators.ordering import ordered_index
from quarry.session import fresh_path

TRAINED = "block long, batches long, examples long, loss double, accuracy double, weights array<double>"


@dataclass
class Probe:
    """Trained weights (a row for each class, the bias last), the classes, and the training log's folder."""

    weights: np.ndarray
    classes: list[int]
    log_path: str

    def scores(self, features: Column) -> Column:
        """The log probability of each class, in the order of ``classes``; NULL without a vector."""
        weights = self.weights

        @F.pandas_udf("array<double>")
        def logits(vectors: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(vectors), dtype=object)
            there = np.flatnonzero(vectors.notna())
            if len(there):
                out.iloc[there] = list(np.vstack(vectors.iloc[there]).astype(float) @ weights[:, :-1].T + weights[:, -1])
            return out
        return log_softmax(logits(features))

    def predict(self, features: Column) -> Column:
        """The most probable class; of equally probable ones the least."""
        best = best_class(self.scores(features))
        return F.when(best.isNotNull(), F.get(F.array(*map(F.lit, self.classes)), best))


def descend(weights: np.ndarray, classes: np.ndarray, rate: float, batch_size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A grouped function: one pass of descent over a block's rows in their order, and its mean loss and accuracy."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        points = np.hstack([np.vstack(rows["features"]).astype(float), np.ones((len(rows), 1))])
        target = np.searchsorted(classes, rows["label"].to_numpy())
        own, loss, hits = weights.copy(), 0.0, 0
        batch = rows["place"].to_numpy() // batch_size
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(batch)) + 1):
            logits = points[part] @ own.T
            logits -= logits.max(axis=1, keepdims=True)
            chance = np.exp(logits)
            chance /= chance.sum(axis=1, keepdims=True)
            at = np.arange(len(part)), target[part]
            loss -= np.log(np.maximum(chance[at], 1e-300)).sum()
            hits += int((chance.argmax(axis=1) == target[part]).sum())
            chance[at] -= 1
            own -= rate * chance.T @ points[part] / len(part)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "batches": len(np.unique(batch)), "examples": len(rows), "loss": loss / len(rows),
                             "accuracy": hits / len(rows), "weights": [own.ravel()]})
    return run


def permuted(index: Column, n: int, epoch: int, seed: int) -> Column:
    """Another place for each of 0 ... n - 1, different in every epoch."""
    rng = random.Random(f"{seed}-{epoch}")
    step = next(s for s in iter(lambda: rng.randrange(1, max(n, 2)), None) if math.gcd(s, n) == 1)
    return F.pmod(index.cast("decimal(38,0)") * step + rng.randrange(n), F.lit(n)).cast("long")


def train_probe(train: DataFrame, features: str, label: str, id_col: str, epochs: int = 10, batch_size: int = 32, block_batches: int = 100,
                rate: float = 0.001, seed: int = 7) -> Iterator[Probe]:
    """The probe after each epoch of training.

    Rows without a label or a vector take no part. Every epoch uses each row once, in batches of ``batch_size`` of which only
    the last may be smaller, with step size ``rate`` on the batch's mean log loss. Mean loss and
    accuracy of each full block are appended to the table at ``log_path`` (epoch, block, batches,
    examples, loss, accuracy), measured on each batch before its step. Only the weights reach Spark's driver.
    """
    spark = train.sparkSession
    usable = (train.where(F.col(label).isNotNull() & F.col(features).isNotNull())
              .select(F.col(features).cast("array<double>").alias("features"), F.col(label).alias("label"),
                      F.xxhash64(id_col, features, label).alias("hash"), F.monotonically_increasing_id().alias("copy")))
    path, log_path = fresh_path(spark, "probe-rows"), fresh_path(spark, "probe-log")
    ordered_index(usable, [("hash", True), ("copy", True)], "index").select("index", "features", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    n, width = rows.agg(F.count("*"), F.max(F.size("features"))).first()
    classes = sorted(r.label for r in rows.select("label").distinct().collect())
    weights = np.zeros((len(classes), (width or 0) + 1))
    spark.createDataFrame([], f"epoch int, {TRAINED}").drop("weights").write.parquet(log_path)
    for epoch in range(1, epochs + 1):
        if n:
            dealt = rows.withColumn("place", permuted(F.col("index"), n, epoch, seed))
            dealt = dealt.select("features", "label", "place", F.floor(F.col("place") / (batch_size * block_batches)).alias("block"))
            blocks = dealt.groupBy("block").applyInPandas(descend(weights, np.array(classes), rate, batch_size), TRAINED).persist()
            mean = blocks.agg(Summarizer.mean(array_to_vector("weights"), F.col("examples").cast("double")).alias("mean"))
            weights = np.array(mean.select(vector_to_array("mean").alias("mean")).first()["mean"]).reshape(weights.shape)
            full = blocks.where(F.col("examples") == batch_size * block_batches).drop("weights")
            full.select(F.lit(epoch).alias("epoch"), "*").write.mode("append").parquet(log_path)
            blocks.unpersist()
        yield Probe(weights, classes, log_path)


def accuracy_per_epoch(train: DataFrame, test: DataFrame, features: str, label: str, id_col: str, **settings) -> DataFrame:
    """``epoch``, ``n`` test rows, ``correct`` ones and ``accuracy``, their share (NULL without test rows), after each epoch.

    A test row without a vector or a label counts as wrong.
    """
    counts, held_out = [], test.select(F.col(features).cast("array<double>").alias("features"), F.col(label).alias("label"))
    for epoch, probe in enumerate(train_probe(train, features, label, id_col, **settings), 1):
        right = F.count_if(probe.predict(F.col("features")) == F.col("label")) if probe.classes else F.lit(0).cast("long")
        counts.append(held_out.agg(F.lit(epoch).alias("epoch"), F.count("*").alias("n"), right.alias("correct")).first())
    return (train.sparkSession.createDataFrame(counts, "epoch int, n long, correct long")
            .withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n"))))
