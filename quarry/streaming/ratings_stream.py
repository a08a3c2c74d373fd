"""Structured Streaming jobs over the ratings feed: upsert ingest, quarantine, per-movie stats, daily counts.

Each job reads the ratings files as a stream, keeps its progress in a
checkpoint folder, and writes every micro-batch with ``foreachBatch`` under
its batch id. A retried batch overwrites its own output, and every derived
table merges batches with a commutative rule (latest row per key, or a sum
of per-batch deltas), so stopping and restarting the stream, or replaying a
batch, never double counts. Batches are processed without cross-batch
state except where stated, so memory does not grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import is_valid_star
from quarry.operators.ratings import epoch_to_ntz, flag_known, reject_reason
from quarry.sources.upsert import UpsertTable

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, ingested_at timestamp_ntz"
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "ingested_at"]
LATEST_ORDER = ["ts", "ingested_at", "rating"]
LATE_AFTER_SECONDS = 7 * 24 * 3600
# File bytes in one micro-batch. Every batch reads the members, the movies and what earlier batches
# stored, so a backlog of many files is taken in few batches.
BATCH_BYTES = 16 * 1024 ** 3


def ratings_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The ratings files matching ``path`` (a folder or a glob) as a stream, about ``batch_bytes`` per micro-batch."""
    return spark.readStream.schema(RATINGS_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _overwrite(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")


def ingest(spark: SparkSession, source: str, members: DataFrame, movies: DataFrame, out: str) -> None:
    """Validate the stream, quarantine invalid rows with their reason, and upsert valid rows.

    Writes ``out/ratings`` (an :class:`UpsertTable` keyed by user_id and
    movie_id, latest by ts, ingested_at, rating) and ``out/quarantine``.
    Progress lives in ``out/_checkpoint``; calling it again resumes.
    """
    table = UpsertTable(spark, f"{out}/ratings", ["user_id", "movie_id"], LATEST_ORDER)
    users = members.select("user_id")
    items = movies.select("movie_id")

    def batch(df: DataFrame, batch_id: int) -> None:
        flagged = flag_known(df.select(*RATING_COLUMNS), users, items)
        reason = reject_reason(F.col("rating"), F.col("ts"), F.col("known_user"), F.col("known_movie"))
        flagged = flagged.withColumn("reason", reason).persist()
        _overwrite(flagged.where(F.col("reason").isNotNull()).select(*RATING_COLUMNS, "reason"),
                   f"{out}/quarantine", batch_id)
        table.write_batch(flagged.where(F.col("reason").isNull()).select(*RATING_COLUMNS), batch_id)
        flagged.unpersist()

    _run(ratings_stream(spark, source), batch, f"{out}/_checkpoint")


def ingested_table(spark: SparkSession, out: str) -> DataFrame:
    """The current ratings table of :func:`ingest`: one row per (user_id, movie_id)."""
    table = UpsertTable(spark, f"{out}/ratings", ["user_id", "movie_id"], LATEST_ORDER)
    cur = table.read()
    return cur.select("user_id", "movie_id", "rating", epoch_to_ntz(F.col("ts")).alias("rated_at"), "ingested_at")


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").drop("batch")


def movie_stats(spark: SparkSession, source: str, members: DataFrame, movies: DataFrame, out: str) -> None:
    """Keep per-movie count, sum and five-star count current as the stream advances.

    For each batch the latest valid row per (user, movie) is compared with
    the row counted so far (read from the upsert table as of earlier
    batches); a replacing row adds itself and subtracts the old one. The
    per-batch deltas go to ``out/stats_deltas``; summing them gives the
    table. A replayed batch recomputes the same deltas from the same earlier
    batches, so nothing is counted twice.
    """
    table = UpsertTable(spark, f"{out}/ratings", ["user_id", "movie_id"], LATEST_ORDER)
    users = members.select("user_id")
    items = movies.select("movie_id")
    keys = ["user_id", "movie_id"]

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*RATING_COLUMNS).where(is_valid_star(F.col("rating")) & F.col("ts").isNotNull())
        rows = rows.join(users, "user_id", "left_semi").join(items, "movie_id", "left_semi")
        best = F.max(F.struct(*LATEST_ORDER)).alias("_n")
        new = rows.groupBy(*keys).agg(best).persist()
        if table.exists():
            old = (table.read(before_batch=batch_id).join(new.select(*keys), keys, "left_semi")
                   .select(*keys, F.struct(*LATEST_ORDER).alias("_o")))
        else:
            old = spark.createDataFrame([], f"user_id bigint, movie_id bigint, _o struct<ts: bigint, "
                                            f"ingested_at: timestamp_ntz, rating: double>")
        j = new.join(old, keys, "left").where(F.col("_o").isNull() | (F.col("_n") > F.col("_o")))
        five = lambda c: F.when(F.col(c) == 5.0, 1).otherwise(0)
        old_r, new_r = F.col("_o.rating"), F.col("_n.rating")
        deltas = (j.select("movie_id", new_r.alias("nr"), old_r.alias("orr"))
                  .groupBy("movie_id")
                  .agg(F.sum(F.when(F.col("orr").isNull(), 1).otherwise(0)).alias("d_n"),
                       F.sum(F.col("nr") - F.coalesce(F.col("orr"), F.lit(0.0))).alias("d_sum"),
                       F.sum(five("nr") - F.coalesce(five("orr"), F.lit(0))).alias("d_five")))
        _overwrite(deltas, f"{out}/stats_deltas", batch_id)
        table.write_batch(new.select(*keys, "_n.*"), batch_id)
        new.unpersist()

    _run(ratings_stream(spark, source), batch, f"{out}/_checkpoint")


def movie_stats_table(spark: SparkSession, out: str) -> DataFrame:
    d = spark.read.parquet(f"{out}/stats_deltas")
    agg = d.groupBy("movie_id").agg(F.sum("d_n").alias("n_ratings"), F.sum("d_sum").alias("_s"),
                                    F.sum("d_five").alias("n_five"))
    return (agg.where(F.col("n_ratings") > 0)
            .select("movie_id", F.col("n_ratings").cast("bigint"), (F.col("_s") / F.col("n_ratings")).alias("avg_rating"),
                    F.col("n_five").cast("bigint")))


def daily_counts(spark: SparkSession, source: str, out: str) -> None:
    """Collect the distinct rated rows of the stream, from which :func:`daily_table` counts days.

    Each batch stores its distinct rows under its own id, so a retried batch replaces itself.
    Repeats may arrive in any later batch and in any order; they are merged when the days are
    counted, and no row is dropped for the order in which files are read.
    """
    stream = ratings_stream(spark, source).where(F.col("ts").isNotNull() & F.col("rating").isNotNull())

    def batch(df: DataFrame, batch_id: int) -> None:
        _overwrite(df.select(*RATING_COLUMNS).distinct(), f"{out}/rated_rows", batch_id)

    _run(stream, batch, f"{out}/_checkpoint")


def daily_table(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC day of rating time: on-time and late counts and the mean on-time rating.

    A row is late when it arrives more than seven days after its rating time. A day takes no
    further on-time rows seven days after it ends,
    see :func:`closed_days`.
    """
    rows = spark.read.parquet(f"{out}/rated_rows").select(*RATING_COLUMNS).distinct()
    late = F.col("ingested_at") > epoch_to_ntz(F.col("ts") + F.lit(LATE_AFTER_SECONDS))
    return (rows.groupBy(F.to_date(epoch_to_ntz(F.col("ts"))).alias("day"))
            .agg(F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late"),
                 F.avg(F.when(~late, F.col("rating"))).alias("avg_on_time")))


def closed_days(spark: SparkSession, out: str) -> DataFrame:
    """Days that ended at least seven days before the latest arrival: no on-time row can still come."""
    rows = spark.read.parquet(f"{out}/rated_rows")
    latest = rows.agg(F.max("ingested_at").alias("_latest"))
    days = rows.select(F.to_date(epoch_to_ntz(F.col("ts"))).alias("day")).distinct()
    return days.join(latest, F.date_add("day", 8).cast("timestamp_ntz") <= F.col("_latest")).select("day")
