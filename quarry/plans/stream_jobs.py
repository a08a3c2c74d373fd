"""Streaming jobs over the ratings table of a data folder, run to the end of the available files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_path
from quarry.streaming import ratings_stream as rs
from quarry.tables import read_table


def _source(root: str) -> str:
    return f"{root.rstrip('/')}/ratings[.]parquet"


def ratings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream ratings into the upsert table; returns the current table."""
    out = out or fresh_path(spark, "ratings_ingest")
    rs.ingest(spark, _source(root), read_table(spark, root, "members"), read_table(spark, root, "movies"), out)
    return rs.ingested_table(spark, out)


def movie_rating_stats_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "movie_stats")
    rs.movie_stats(spark, _source(root), read_table(spark, root, "members"), read_table(spark, root, "movies"), out)
    return rs.movie_stats_table(spark, out)


def daily_ratings_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "daily_ratings")
    rs.daily_counts(spark, _source(root), out)
    return rs.daily_table(spark, out)
