"""Friendship graph, interest tag and shape jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import geometry, graph, tags
from quarry.plans.search import term_counts
from quarry.session import fresh_path
from quarry.sources.stored import stored_job
from quarry.sources.upsert import UpsertTable
from quarry.tables import read_table


def canonical_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.canonical_edges(read_table(spark, root, "friendships"))


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.node_degrees(read_table(spark, root, "friendships"))


def max_degree_node(spark: SparkSession, root: str) -> DataFrame:
    return graph.max_degree_node(read_table(spark, root, "friendships"))


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    return tags.normalize_tags(read_table(spark, root, "profiles"))


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_frequencies(read_table(spark, root, "profiles"))


def top_interests(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return tags.top_tags(read_table(spark, root, "profiles"), k)


def node_top_tags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return tags.node_top_tags(read_table(spark, root, "profiles"), k)


def bloom_signatures(spark: SparkSession, root: str) -> DataFrame:
    return tags.bloom_signatures(read_table(spark, root, "profiles"))


def bloom_lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    return tags.bloom_lookup_audit(read_table(spark, root, "profiles"))


def interest_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The nodes that list a word of the article corpus as an interest, for every word; signatures are stored for later lookups."""
    signed = stored_job(spark, root, "signed-nodes", ["profiles"], tags.signed_nodes)
    return tags.interest_lookup(term_counts(spark, root).select(F.col("term").alias("key")), signed)


def profile_upsert(spark: SparkSession, root: str, path: str | None = None,
                   n_batches: int = 3) -> DataFrame:
    """Merge profile versions into the current node table, written batch by batch and read merged.

    The versions are split into batches by a hash of the row, so each batch
    carries versions in no particular order; the merged table does not
    depend on how the versions were batched.
    """
    profiles = read_table(spark, root, "profiles").select(*tags.PROFILE_COLUMNS)
    table = UpsertTable(spark, path or fresh_path(spark, "profiles_current"), ["node_id"],
                        tags.CURRENT_ORDER)
    bucket = F.pmod(F.xxhash64(*tags.PROFILE_COLUMNS), F.lit(n_batches))
    for b in range(n_batches):
        table.write_batch(profiles.where(bucket == b), b)
    return table.read().select(*tags.PROFILE_COLUMNS)


def split_by_chord(spark: SparkSession, root: str) -> DataFrame:
    return geometry.split_by_chord(read_table(spark, root, "shapes"))


def convex_hulls(spark: SparkSession, root: str) -> DataFrame:
    return geometry.convex_hulls(read_table(spark, root, "shapes"))
