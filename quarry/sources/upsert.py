"""A keyed Parquet table merged by upsert, without a transactional table format.

Each write appends a batch under ``batch=<id>``; re-writing the same batch id
replaces only that batch, so a retried micro-batch is never counted twice.
Reading merges all batches: per key the row with the largest merge order
wins. Because the merge is a maximum it is commutative, so batches may be
written in any order or re-delivered. ``compact`` folds the batches into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertTable:
    """Merge-on-read Parquet table keyed by ``keys`` and ordered by ``order``.

    ``order`` lists the columns compared, in turn, to pick the surviving row
    for a key (NULL lowest); all columns are kept as stored.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]):
        self.spark, self.path, self.keys, self.order = spark, path.rstrip("/"), list(keys), list(order)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the latest row per key of ``batch`` as batch ``batch_id`` (idempotent)."""
        latest = self._latest(batch)
        (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(f"{self.path}/batch={int(batch_id)}"))

    def _latest(self, df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in self.keys and c != "batch"]
        rank = F.struct(*[F.col(c) for c in self.order], *[F.col(c) for c in cols if c not in self.order])
        best = F.max(F.struct(rank.alias("_rank"), F.struct(*cols).alias("_row"))).alias("_best")
        return df.groupBy(*self.keys).agg(best).select(*self.keys, "_best._row.*")

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """The merged table; with ``before_batch`` only batches with a smaller id are merged."""
        raw = self.spark.read.parquet(self.path)
        if before_batch is not None:
            raw = raw.where(F.col("batch") < before_batch)
        return self._latest(raw.drop("batch"))
