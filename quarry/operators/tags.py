"""Profile versions, interest tags and Bloom signatures.

Popular tags can hold a large share of all tag occurrences, so tag counts
combine partially before the shuffle, and matching nodes against the top
tags joins on the tag against a table of at most k rows, which the planner
broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tags import normalized_tags, raw_tags, signature, tag_bits

PROFILE_COLUMNS = ["node_id", "handle", "city", "joined", "status", "interests", "updated_at"]
# Columns compared, in turn, to pick a node's current version (NULL lowest).
CURRENT_ORDER = ["updated_at", "interests", "handle", "city", "joined", "status"]
# Interest keys looked up through the signatures by default.
LOOKUP_KEYS = ("AI", "computers", "travel")


def current_versions(profiles: DataFrame, order: Sequence[str] = CURRENT_ORDER) -> DataFrame:
    """The latest version per node: the largest ``order`` tuple, as one partial-combined max."""
    rest = [c for c in profiles.columns if c not in order and c != "node_id"]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    out = profiles.groupBy("node_id").agg(best)
    return out.select("node_id", *[F.col(f"_v.{c}").alias(c) for c in profiles.columns if c != "node_id"])


def normalize_tags(profiles: DataFrame) -> DataFrame:
    """Each profile row's normalized tags, in order, repeats kept."""
    return profiles.select("node_id", "updated_at", normalized_tags(F.col("interests")).alias("tags"))


def tag_frequencies(profiles: DataFrame) -> DataFrame:
    """Occurrences of each normalized tag over all profile rows (the empty tag included)."""
    tags = profiles.select(F.explode(normalized_tags(F.col("interests"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count("*").alias("n"))


def top_tags(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tags, ties by ascending tag, ranked from 1."""
    top = tag_frequencies(profiles).orderBy(F.desc("n"), F.asc("tag")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("tag"))))
    return ranked.select(F.col("rank").cast("int"), "tag", "n")


def node_top_tags(profiles: DataFrame, k: int = 10) -> DataFrame:
    """Per node: the distinct top-k tags it has (over all its versions), in rank order."""
    top = top_tags(profiles, k).select("tag", "rank")
    node_tags = (profiles.select("node_id", F.explode(normalized_tags(F.col("interests"))).alias("tag"))
                 .distinct())
    hits = (node_tags.join(F.broadcast(top), "tag").groupBy("node_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "tag"))).alias("_hits")))
    nodes = profiles.select("node_id").distinct()
    return (nodes.join(hits, "node_id", "left")
            .select("node_id", F.coalesce(F.transform("_hits", lambda h: h["tag"]),
                                          F.array().cast("array<string>")).alias("top")))


def bloom_signatures(profiles: DataFrame, combine: str = "or") -> DataFrame:
    """One 64-bit mask per node over the raw tags of its current version."""
    cur = current_versions(profiles.select("node_id", "updated_at", "interests", "handle"),
                           ["updated_at", "interests", "handle"])
    return cur.select("node_id", signature(raw_tags(F.col("interests")), combine).alias("signature"))


def bloom_lookup_audit(profiles: DataFrame, keys: Sequence[str] = LOOKUP_KEYS,
                       combine: str = "or") -> DataFrame:
    """Per key: candidate nodes by mask test, true and false positives, and missed nodes.

    All keys are tested in one pass over the signature table: each key
    contributes four conditional counts to a single aggregation.
    """
    cur = current_versions(profiles.select("node_id", "updated_at", "interests", "handle"),
                           ["updated_at", "interests", "handle"])
    tagged = cur.select(signature(raw_tags(F.col("interests")), combine).alias("sig"),
                        raw_tags(F.col("interests")).alias("tags"))
    aggs = []
    for i, key in enumerate(keys):
        bits = tag_bits(F.lit(key))
        cand = F.col("sig").bitwiseAND(bits) == bits
        truth = F.array_contains("tags", key)
        aggs += [F.count_if(cand).alias(f"c{i}"), F.count_if(cand & truth).alias(f"t{i}"),
                 F.count_if(cand & ~truth).alias(f"f{i}"), F.count_if(~cand & truth).alias(f"m{i}")]
    counts = tagged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(key).alias("key"), F.col(f"c{i}").alias("candidates"),
                              F.col(f"t{i}").alias("true_pos"), F.col(f"f{i}").alias("false_pos"),
                              F.col(f"m{i}").alias("false_neg"))
                     for i, key in enumerate(keys)])
    return counts.select(F.inline(rows))


def signed_nodes(profiles: DataFrame, combine: str = "or") -> DataFrame:
    """One row per node and distinct raw tag of its current version, to store for lookups.

    ``part`` holds the tag's own bits and ``signature`` those of all tags of the node.
    """
    cur = current_versions(profiles.select("node_id", "updated_at", "interests", "handle"), ["updated_at", "interests", "handle"])
    tags = F.array_distinct(raw_tags(F.col("interests")))
    rows = cur.select("node_id", "interests", signature(raw_tags(F.col("interests")), combine).alias("signature"), F.explode(tags).alias("tag"))
    return rows.withColumn("part", tag_bits(F.col("tag")))


def interest_lookup(keys: DataFrame, signed: DataFrame) -> DataFrame:
    """``key``, ``node_id`` and ``interests`` of every node of :func:`signed_nodes` that lists a key exactly.

    A table of keys is looked up at once: a key meets the tags that have its bits by an equi-join,
    and those that only share the bits are left out.
    """
    wanted = keys.select("key").where("key IS NOT NULL").distinct().withColumn("part", tag_bits(F.col("key")))
    return signed.join(wanted, "part").where(F.col("tag") == F.col("key")).select("key", "node_id", "interests")
