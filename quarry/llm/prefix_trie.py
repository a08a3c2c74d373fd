"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

Every distinct sequence of first turns is a node. A conversation is laid out in blocks of
positional turn columns; one ``GROUP BY ... ROLLUP`` over these columns aggregates all
prefixes of a block together. A long conversation goes on in further blocks, each keyed by
the node that the block before it ends in, so one query covers conversations of any length.

A turn is known by 128 bits of hash and its size in bytes, a node by 128 bits of hash of all
its turns with their positions. Texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path

BLOCK_TURNS = 8
TURNS = [f"turn_{i}" for i in range(1, BLOCK_TURNS + 1)]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def placed_hash(depth: Column, said: Column) -> list[Column]:
    """Two independent hashes of a turn at its depth; a missing turn is 0."""
    return [F.when(said.isNull(), F.lit(0)).otherwise(F.xxhash64(depth, said["first"], said["second"])),
            F.when(said.isNull(), F.lit(0)).otherwise(F.xxhash64(said["second"], F.lit(7), depth, said["first"]))]


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The blocks of every conversation, and where it ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` (``conv_id``)
    may name ones without turns. Returns ``conv_id``, ``depth`` (turns before the row's block),
    ``node`` (the node at that depth), ``turn_1`` ... ``turn_8``, ``is_block`` and ``is_end``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(F.xxhash64(F.lit(1), role, text).alias("first"), F.xxhash64(F.lit(2), text, role).alias("second"),
                    F.octet_length(text).cast("long").alias("n_bytes"))
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()
    # Each conversation begins with a row that stands for the root.
    rows = (turns.select("conv_id", F.lit(1).alias("_part"), F.col("turn").alias("_turn"), said.alias("said"))
            .unionByName(ids.select("conv_id", F.lit(0).alias("_part")), allowMissingColumns=True).where("conv_id IS NOT NULL"))
    order = Window.partitionBy("conv_id").orderBy("_part", F.col("_turn").asc_nulls_first(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long") - 1)
    first, second = placed_hash(F.col("depth"), F.col("said"))
    return (rows.select("conv_id", "depth",
                        F.struct(F.bit_xor(first).over(so_far).alias("first"), F.bit_xor(second).over(so_far).alias("second")).alias("node"),
                        *[F.lead("said", i).over(order).alias(name) for i, name in enumerate(TURNS, 1)])
            .withColumn("is_end", F.col(TURNS[0]).isNull())
            .withColumn("is_block", (F.col("depth") % BLOCK_TURNS == 0) & (~F.col("is_end") | (F.col("depth") == 0)))
            .where("is_block OR is_end"))


def roll_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the conversations that begin with each node.

    Returns ``node``, ``parent`` (NULL for the root), ``depth``, ``n_bytes`` (of its last turn) and the aggregates.
    """
    levels = blocks.sparkSession.sql(f"""
        SELECT node AS _start, depth AS _depth, {', '.join(TURNS)}, {aggregates},
               {BLOCK_TURNS} - bit_count(grouping_id()) AS _level
        FROM {{blocks}} WHERE is_block
        GROUP BY node, depth, ROLLUP({', '.join(TURNS)})""", blocks=blocks)
    last = F.element_at(F.array(*TURNS), F.greatest("_level", F.lit(1)))
    # A block's own start was counted as a node of the block before it; shorter conversations leave columns empty.
    levels = levels.withColumn("_last", last).where("(_level > 0 AND _last IS NOT NULL) OR (_level = 0 AND _depth = 0)")

    def key(upto: Column) -> Column:
        parts = [placed_hash(F.col("_depth") + i, F.when(upto >= i, F.col(name))) for i, name in enumerate(TURNS, 1)]
        return F.struct(*[reduce(lambda a, b: a.bitwiseXOR(b), [p[k] for p in parts], F.col("_start")[side]).alias(side)
                          for k, side in enumerate(("first", "second"))])
    return (levels.withColumn("node", key(F.col("_level"))).withColumn("parent", F.when(F.col("_level") > 0, key(F.col("_level") - 1)))
            .withColumn("depth", F.col("_depth") + F.col("_level"))
            .withColumn("n_bytes", F.when(F.col("_level") > 0, F.col("_last.n_bytes")).otherwise(0))
            .drop("_start", "_depth", "_level", "_last", *TURNS))


def prefix_trie(blocks: DataFrame) -> DataFrame:
    """One row per node of the trie of :func:`conversation_blocks`.

    ``node`` and ``parent`` are keys, ``conv_id`` is the least conversation that begins with
    the node (so its turn number ``depth`` is the node's last turn) and ``parent_conv_id`` that
    of the parent. ``n_convs`` conversations begin with the node, ``n_children`` nodes follow
    it, and its subtree, the node included, has ``n_leaves`` nodes without children.
    ``saved_bytes`` is what storing each turn of the subtree once saves.

    Turns are ordered by ``turn``, missing ones first, then by content. A missing role or text
    is empty. Repeated turn rows are turns of their own. Rows without ``conv_id`` belong to no
    conversation and take no part. Without conversations there is no node. Other columns are ignored.
    """
    nodes = stored(roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                   .withColumn("_saved", (F.col("n_convs") - 1) * F.col("n_bytes")), "trie-nodes")
    # A node's least conversation owns it. A conversation owns the end of its path, so a subtree
    # holds all that its conversations own, but for what its own owner owns above it.
    owned = nodes.groupBy("conv_id").agg(F.sum("_saved").alias("_saved"), F.count_if(F.col("n_children") == 0).alias("_leaves"))
    below = roll_up(blocks.where("is_block").join(owned, "conv_id", "left"),
                    "coalesce(sum(_saved), 0) AS _all_saved, coalesce(sum(_leaves), 0) AS n_leaves").select("node", "_all_saved", "n_leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = (nodes.withColumn("_above", F.coalesce(F.sum("_saved").over(above), F.lit(0))).join(below, "node")
             .withColumn("saved_bytes", F.col("_all_saved") - F.col("_above")).drop("_saved", "_above", "_all_saved", "n_bytes"))
    # The root has the most children and the least conversation of all, which is no join.
    root = nodes.where("depth = 0").select(F.min("conv_id")).scalar()
    parents = nodes.where("depth > 0 AND n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv"))
    deep = nodes.where("depth > 1").join(parents, "parent").withColumnRenamed("_parent_conv", "parent_conv_id")
    high = nodes.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, root))
    return deep.unionByName(high)


def conversation_ends(blocks: DataFrame) -> DataFrame:
    """``conv_id`` and the ``node`` that it ends in, for every conversation."""
    return blocks.where("is_end").select("conv_id", "node")
