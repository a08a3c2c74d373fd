"""Exact Jaccard join of documents on sets of word n-grams, by prefix filtering.

Each set is ordered from rare to frequent n-grams. Two sets that are similar enough share one
of their first few, their prefixes, so only documents that meet in a prefix n-gram are
compared. Lengths and the place of that n-gram rule out most of these pairs in the join, and a
count of n-grams by range rules out more before the exact comparison.

An n-gram in the prefixes of many documents, as large groups of near copies have it, would
make pairs without end. Documents joined by such n-grams form crowds, which are compared block
by block with matrix products; a block gives at most one link for each of its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import mix, shingle_sets, word_hashes
from quarry.llm.set_links import connected_classes, link_block, pack, similar, stored, unpack
from quarry.session import fresh_path, remove

SKETCH_BITS, SLICE_BITS = 22, 16  # counters of the frequency sketch, and of the slices it is added up in
FILTER_BITS = 25                  # of the filter for sets that are to be compared, 4 MB
LONG_LIST = 8                     # documents that may share a prefix n-gram and still be paired one by one
BLOCK_SHINGLES = 2**17            # n-grams in a block of a crowd
BLOCK_DOCUMENTS = 1000            # and the most documents in one


def describe(words: pd.Series) -> pd.DataFrame:
    """Size, hash and packed n-grams of each document's set; the hash of an empty set is NULL."""
    rows = []
    for start in range(0, len(words), 500):
        for codes in shingle_sets(words.iloc[start:start + 500].tolist()):
            content = mix(np.add.reduce(mix(codes, 3), keepdims=True), len(codes)).view(np.int64)[0] if len(codes) else None
            rows.append((len(codes), content, pack(codes)))
    return pd.DataFrame(rows, columns=["n", "content", "codes"]).astype({"content": "Int64"})


def count_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often a task's n-grams fall on each counter of the sketch, in slices."""
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        for start in range(0, len(batch), 1000):
            codes = unpack(b"".join(batch["codes"].iloc[start:start + 1000]))
            counts += np.bincount((codes >> np.uint64(48 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
    slices = np.minimum(counts, 2**16 - 1).astype(np.uint16).reshape(-1, 1 << SLICE_BITS)
    yield pd.DataFrame({"slice": range(len(slices)), "counts": [s.tobytes() for s in slices]})


def add_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of each slice as a byte that grows with its logarithm."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch["slice"], batch["counts"]):
            sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
    yield pd.DataFrame({"slice": list(sums), "counts": [np.minimum(6 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]})


def frequency_sketch(sets: DataFrame) -> np.ndarray:
    """A byte for each counter that tells how frequent its n-grams are; 4 MB, however large the corpus."""
    parts = sets.select("codes").mapInPandas(count_codes, "slice int, counts binary")
    rows = parts.repartition("slice").mapInPandas(add_slices, "slice int, counts binary").collect()
    return np.frombuffer(b"".join(r.counts for r in sorted(rows)), np.uint8)


def prefixes(sketch: np.ndarray, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The n-grams of each set's prefix, rare ones first, with their places; equal sets of a batch count once."""
    def run(batches):
        for batch in batches:
            batch = batch.drop_duplicates("content")
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                size = part["n"].to_numpy()
                codes, owner = unpack(b"".join(part["codes"])), np.repeat(np.arange(len(part)), size)
                order = np.lexsort((codes, sketch[(codes >> np.uint64(48 - SKETCH_BITS)).astype(np.int64)], owner))
                place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
                first = np.flatnonzero(place < (size + (-size * percent // 100) + 1)[owner])
                yield pd.DataFrame({"token": codes[order[first]].view(np.int64), "content": part["content"].to_numpy()[owner[first]],
                                    "n": size[owner[first]], "place": place[first]})
    return run


def among(contents: DataFrame) -> Callable[[Column], Column]:
    """A test of a set's ``content``: true for all of ``contents``, and for few others unless these are many millions.

    As a content is a hash, its last FILTER_BITS bits are the place of its mark in a bitmap.
    """
    place = F.col("content").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = (contents.groupBy(F.shiftright(place, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("marks")).collect())
    marks = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for r in parts:
        marks[r.part] = np.frombuffer(r.marks, np.uint8)
    marks = marks.ravel()

    @F.pandas_udf("boolean")
    def marked(content: pd.Series) -> pd.Series:
        at = content.to_numpy() & ((1 << FILTER_BITS) - 1)
        return pd.Series(marks[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)
    return marked


def crowd_cells(lists: DataFrame, percent: int) -> DataFrame:
    """Which documents that meet in frequent prefix n-grams (``token``, ``content``, ``n``) to compare in which cell."""
    first = lists.groupBy("content").agg(F.min("token").alias("_first"))
    tokens = connected_classes(lists.join(first, "content").select(F.col("token").alias("a"), F.col("_first").alias("b")).distinct())
    # Sets that are similar enough are in the same class of lengths or in neighbouring ones.
    length = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)) + 1e-9)
    crowds = stored(lists.join(tokens, F.col("token") == F.col("node"))
                    .select(F.col("label").alias("crowd"), "content", "n", length.alias("length")).distinct(), "crowds")
    counted = crowds.groupBy("crowd", "length").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"))
    next_ = counted.select("crowd", (F.col("length") - 1).alias("length"), F.col("blocks").alias("above"))
    last = counted.select("crowd", (F.col("length") + 1).alias("length"), F.col("blocks").alias("below"))
    placed = (crowds.join(counted, ["crowd", "length"]).join(next_, ["crowd", "length"], "left").join(last, ["crowd", "length"], "left")
              .withColumn("own", F.pmod(F.xxhash64("content"), "blocks")))
    numbers = {n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("blocks", "above", "below")}
    # A cell is a pair of blocks, first and second, of the class ``lower`` and the one ``step`` above it.
    meetings = {"blocks": ("length", 0, "least(own, k)", "greatest(own, k)", "own <= k"), "above": ("length", 1, "own", "k", "true"),
                "below": ("length - 1", 1, "k", "own", "false")}
    cells = [placed.select("crowd", "content", "n", "length", "own", F.explode(numbers[name]).alias("k"))
             .selectExpr("crowd", "content", "n", f"{lower} AS lower", f"{step} AS step", f"{p} AS p", f"{q} AS q", f"{side} AS first")
             for name, (lower, step, p, q, side) in meetings.items()]
    return cells[0].union(cells[1]).union(cells[2])


def linked_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Which documents are joined by links of similar sets.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, the
    size of its set of distinct five-word n-grams (A-Z in lower case), and ``component_id``, the
    least id that links lead to. Two documents link if the Jaccard similarity of their sets is at
    least ``percent`` percent. A text of one to four words is one n-gram. A text without words
    (NULL, empty or blank) links with nothing, not even with its like, and is its own component.
    Repeated rows and copies have equal sets and count as linked; a missing id is never the least
    if there is another. Other columns are ignored.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    description = F.pandas_udf(describe, "n long, content long, codes binary")(word_hashes(F.translate("text", upper, upper.lower())))
    path = fresh_path(docs.sparkSession, "ngram-sets")
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), description.alias("_set"))
     .select("doc_id", "row", "_set.*").write.parquet(path))
    described = docs.sparkSession.read.parquet(path)
    filled = described.where("content IS NOT NULL")
    heads = (filled.select("content", "n", "codes")
             .mapInPandas(prefixes(frequency_sketch(filled), percent), "token long, content long, n long, place long"))
    together = Window.partitionBy("token")
    lists = stored(heads.repartition("token").dropDuplicates(["token", "content"]).withColumn("listed", F.count("*").over(together))
                   .where("listed > 1"), "prefix-lists")
    short = lists.where(F.col("listed") <= LONG_LIST)
    other = short.select("token", F.col("content").alias("b"), F.col("n").alias("_n"), F.col("place").alias("_place"))
    total, most = F.col("n") + F.col("_n"), F.least(F.col("n") - F.col("place"), F.col("_n") - F.col("_place"))
    fits = ((F.col("content") < F.col("b")) & (100 * F.least("n", "_n") >= percent * F.greatest("n", "_n"))
            & ((100 + percent) * most >= percent * total))
    pairs = stored(short.join(other, "token").where(fits).select(F.col("content").alias("a"), "b").distinct(), "pairs")
    cells = stored(crowd_cells(lists.where(F.col("listed") > LONG_LIST), percent), "cells")
    # The n-grams of one row of each set that is still to compare; they take more room than all else.
    # They are always shuffled, as the lists they are joined with grow with the corpus. Most other
    # sets are left out before, and all of them are deleted after.
    compared = stored(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).union(cells.select("content")).distinct(), "compared")
    maybe = filled.where(among(compared)("content"))
    row_of = maybe.select("row", "content").join(compared, "content", "left_semi").groupBy("content").agg(F.min("row").alias("row"))
    sets = stored(maybe.select("row", "codes").join(row_of.hint("merge"), "row").drop("row"), "compared-sets").hint("merge")
    sizes = stored(described.select("doc_id", F.col("n").alias("n_shingles"), "content"), "set-sizes")
    remove(docs.sparkSession, path)
    both = pairs
    for x in "ab":
        both = both.join(sets.select(F.col("content").alias(x), F.col("codes").alias(f"_{x}")).hint("merge"), x)
    links = (both.where(F.pandas_udf(similar(percent), "boolean")("_a", "_b")).select("a", "b")
             .union(cells.join(sets, "content").groupBy("crowd", "lower", "step", "p", "q")
                    .applyInPandas(link_block(percent), "a long, b long")))
    labels = connected_classes(links)
    classes = (sizes.join(labels, F.col("content") == F.col("node"), "left")
               .withColumn("label", F.coalesce("label", "content")))
    least = classes.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("_least"))
    return classes.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))
