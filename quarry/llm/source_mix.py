"""Mix sources to target weights with hash thresholds instead of a sort.

Each source gets a target number of words. Whole copies of the source cover the whole part
of target / size; for the rest every document has a fixed 64-bit hash, and those below a
threshold are taken once more. The threshold is found digit by digit: a histogram of words
by source and the next hash digit shows in which bucket the budget runs out, and only that
bucket is looked at again. No document is sorted, and what is kept per source is one number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path

DIGIT_BITS = 12
HASH_BITS = 60  # five digits
MOST_COPIES = 3
FEW_SOURCES = 100_000  # sources whose plan is sent to every executor


def word_count(text: Column) -> Column:
    """Words between blanks (space, tab, line and page breaks of ASCII); NULL has none."""
    pieces = F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", -1)
    return (F.size(pieces) - (F.get(pieces, F.lit(0)) == "").cast("int")
            - ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point order, NULL
    last, get ``weights`` in turn and share the total size by them. No target exceeds
    ``most`` times its source's size; what is over goes to the others by weight. With
    c = most * size / weight in ascending order, the capped sources are the first ones, up to
    the point where the rest can share what is left.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_cap = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    ranked = (per_source.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
              .withColumn("_cap", most * F.col("source_size").cast("double"))
              .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
              .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
              .withColumn("_weight_left", F.sum("_weight").over(everything)
                          - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.col("_weight_left")))
    level = F.min_by("_level", F.when(F.col("_ratio") >= F.col("_level"), F.col("_ratio"))).over(everything)
    return (ranked.withColumn("target", F.least("_cap", F.col("_weight") * level))
            .select("source", "source_size", "target"))


def beside(table: DataFrame) -> DataFrame:
    """``table``, with one short row for each source, as a side to join documents with.

    Documents stay where they are if there are few sources, so a large source is not one task.
    """
    return F.broadcast(table) if table.count() <= FEW_SOURCES else table.hint("merge")


def find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how many whole copies to take and below which hash one more.

    Returns ``source``, ``copies`` and ``below``: a document gets one more copy if its hash is
    less than ``below``. The last bucket is taken if that brings the total nearer the budget.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    open_ = (targets.withColumn("copies", copies.cast("int"))
             .withColumn("_budget", F.col("target") - F.col("copies") * F.col("source_size"))
             .select("source", "copies", "_budget", F.lit(0).cast("long").alias("_prefix")))
    for shift in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        bucket = F.shiftright("hash", shift)
        inside = sizes.join(beside(open_.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftright("hash", shift + DIGIT_BITS) == F.col("_prefix")))
        histogram = inside.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_words"))
        running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        placed = (histogram.join(open_.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                  .withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0))))
        # The bucket in which the budget runs out; the last one if rounding leaves a trace of budget.
        boundary = (placed.where(F.col("_before") <= F.col("_budget")).groupBy("source", "copies")
                    .agg(F.max_by(F.struct("_bucket", "_words", (F.col("_budget") - F.col("_before")).alias("_rest")),
                                  "_bucket").alias("_b")))
        open_ = boundary.select("source", "copies", F.col("_b._rest").alias("_budget"),
                                F.col("_b._bucket").alias("_prefix"), F.col("_b._words").alias("_last")).checkpoint()
        open_ = open_ if shift == 0 else open_.drop("_last")
    nearer = (F.col("_budget") * 2 > F.col("_last")).cast("long")
    return open_.select("source", "copies", (F.col("_prefix") + nearer).alias("below"))


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": word_count(F.col("text")), "hash": F.shiftrightunsigned(
        F.xxhash64("doc_id", "text"), 64 - HASH_BITS)})


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """The slim table of ``doc_id``, ``source``, ``size`` and ``hash``, and the plan of each source.

    Text is read once, to count its words; everything after that reads the slim table.
    """
    path = fresh_path(docs.sparkSession, "document-sizes")
    with_size_and_hash(docs).select("doc_id", "source", "size", "hash").write.parquet(path)
    sizes = docs.sparkSession.read.parquet(path)
    targets = source_targets(sizes, weights, most).checkpoint()
    found = find_thresholds(sizes, targets).withColumnRenamed("source", "_source")
    plan = (targets.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target",
                    F.coalesce("copies", F.lit(0)).alias("_whole"), F.coalesce("below", F.lit(0)).alias("_below")))
    return sizes, beside(plan.checkpoint())


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows that have ``source`` and ``hash``."""
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_whole") + (F.col("hash") < F.col("_below")).cast("int"))
            .drop("_source", "_whole", "_below"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """How many words and copies of every document the mix takes.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``,
    ``size`` in words, ``source_size``, ``target`` (words wanted from its source), ``copies``
    and ``taken`` = copies * size. The hash depends on ``doc_id`` and ``text`` alone, so
    reruns agree; repeated rows share a hash and are taken alike. A source's taken words miss
    the target by at most half of one document (or of one set of repeated rows). NULL texts
    are empty, and NULL is a source of its own. An empty table gives an empty result.
    """
    sizes, plan = plan_mix(docs.select("doc_id", "text", "source"), weights, most)
    return (with_copies(sizes, plan).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "size", "source_size", "target", "copies", "taken"))


def apply_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; texts are not shuffled for it."""
    _, plan = plan_mix(docs.select("doc_id", "text", "source"), weights, most)
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    return (with_copies(with_size_and_hash(rows), plan).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*"))
