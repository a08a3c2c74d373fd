"""Validation, de-duplication and train/test split of raw ratings.

Ratings are the largest table and carry skew (one movie holds about a tenth of
the rows), so every operator here is a filter, a semi join against a dimension
(broadcast by the planner when its measured size is small, shuffled
otherwise) or an aggregation with map-side partial combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import is_valid_star

# Ratings with ts before this instant (2024-01-01 00:00:00 UTC) are train, the rest test.
TRAIN_CUTOFF_TS = 1704067200

# Reasons an ingested ratings row is rejected, in the order the rules are checked.
REJECT_RULES = ("null_rating", "bad_rating", "null_ts", "unknown_user", "unknown_movie")

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a time-zone-free UTC timestamp."""
    name = seconds if isinstance(seconds, str) else None
    if name is not None:
        return F.expr(f"timestampadd(SECOND, `{name}`, {EPOCH_NTZ})")
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def flag_known(ratings: DataFrame, members: DataFrame, movies: DataFrame) -> DataFrame:
    """Add boolean columns ``known_user`` and ``known_movie`` by left joins on the dimensions."""
    users = members.select(F.col("user_id").alias("_u")).distinct().withColumn("known_user", F.lit(True))
    items = movies.select(F.col("movie_id").alias("_m")).distinct().withColumn("known_movie", F.lit(True))
    out = (ratings.join(users, ratings.user_id == users._u, "left")
           .join(items, F.col("movie_id") == items._m, "left"))
    return (out.withColumn("known_user", F.coalesce("known_user", F.lit(False)))
            .withColumn("known_movie", F.coalesce("known_movie", F.lit(False)))
            .drop("_u", "_m"))


def reject_reason(rating: Column, ts: Column, known_user: Column, known_movie: Column) -> Column:
    """The first rule a ratings row breaks, or NULL for a valid row."""
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when(~is_valid_star(rating), F.lit("bad_rating"))
            .when(ts.isNull(), F.lit("null_ts"))
            .when(~known_user, F.lit("unknown_user"))
            .when(~known_movie, F.lit("unknown_movie")))


def valid_ratings(ratings: DataFrame, members: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows with a whole 1-5 rating, a ts, and ids present in members and movies."""
    rows = ratings.where(is_valid_star(F.col("rating")) & F.col("ts").isNotNull())
    rows = rows.join(members.select("user_id"), "user_id", "left_semi")
    return rows.join(movies.select("movie_id"), "movie_id", "left_semi")


def latest_per_pair(rows: DataFrame, keys=("user_id", "movie_id")) -> DataFrame:
    """One row per key: the largest (ts, ingested_at, rating); exact repeats collapse.

    A single ``max`` over a struct, so partial aggregation runs before the shuffle.
    """
    best = F.max(F.struct("ts", "ingested_at", "rating")).alias("_b")
    return (rows.groupBy(*keys).agg(best)
            .select(*keys, F.col("_b.rating").alias("rating"), F.col("_b.ts").alias("ts"),
                    F.col("_b.ingested_at").alias("ingested_at")))


def clean_ratings(ratings: DataFrame, members: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings reduced to the latest row per (user_id, movie_id).

    Columns: user_id, movie_id, rating, ts, ingested_at.
    """
    cols = ratings.select("user_id", "movie_id", "rating", "ts", "ingested_at")
    return latest_per_pair(valid_ratings(cols, members, movies))


def split_train_test(clean: DataFrame, cutoff_ts: int = TRAIN_CUTOFF_TS) -> tuple[DataFrame, DataFrame]:
    """Train is ts before the cut-off; test is the rest."""
    return clean.where(F.col("ts") < cutoff_ts), clean.where(F.col("ts") >= cutoff_ts)


def rejected_ratings(ratings: DataFrame, members: DataFrame, movies: DataFrame) -> DataFrame:
    """Every invalid ratings row, once per occurrence, with the first rule it breaks."""
    flagged = flag_known(ratings.select("user_id", "movie_id", "rating", "ts", "ingested_at"),
                         members, movies)
    reason = reject_reason(F.col("rating"), F.col("ts"), F.col("known_user"), F.col("known_movie"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("user_id", "movie_id", "rating", "ts", "ingested_at", "reason"))
