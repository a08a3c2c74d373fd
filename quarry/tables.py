"""Access to the raw tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from data folder ``root``.

    Column pruning and filters applied later reach the Parquet scan, so callers
    select only what they use.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
