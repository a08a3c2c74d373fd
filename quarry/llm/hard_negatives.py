"""Hard negatives for contrastive training, with bounds along a spanning tree of the anchors.

An anchor's negatives should score nearly as high as one of its positives. Anchors are linked
to a minimum spanning tree. By the Cauchy-Schwarz inequality, a row's score at an anchor lies
within its score at the tree's parent, plus or minus the length of the edge times the row's
norm. Only rows whose bounds overlap the window of wanted scores are scored again.

Rows and anchors are dealt over a grid of blocks. Each cell returns the few best of its rows
for each of its anchors, so memory, output and the longest task don't depend on the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path

BLOCK_VALUES = 2**19  # vector components in a block of rows
TREE_ANCHORS = 256    # anchors in one spanning tree
MOSTLY = 0.25         # from this share of open rows on, one matrix product scores all rows of a level


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; short ones end in zeros. Integer, if a double can't hold 100 times the products."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out if len(out) and float(np.abs(out.astype(float)).max()) ** 2 * width * 100 >= 2.0**52 else out.astype(float)


def spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, length of the edge to it and level of every anchor in a minimum spanning tree; 0 is the root."""
    points = anchors.astype(float)
    square = (points**2).sum(axis=1)
    parent, level = np.zeros(len(points), int), np.zeros(len(points), int)
    edge, open_, at = np.full(len(points), np.inf), np.ones(len(points), bool), 0
    edge[0] = 0
    for _ in points[1:]:
        open_[at] = False
        far = np.maximum(square + square[at] - 2 * points @ points[at], 0)
        nearer = open_ & (far < edge)
        edge[nearer], parent[nearer] = far[nearer], at
        at = int(np.where(open_, edge, np.inf).argmin())
        level[at] = level[parent[at]] + 1
    return parent, np.sqrt(edge), level


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   overlap: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(scores, known) of every anchor and row; scores are exact where known.

    ``overlap(anchor, lower, upper)`` tells which rows may matter to an anchor, from bounds of
    their scores. All of these are known in the end.
    """
    norms = np.sqrt((rows.astype(float)**2).sum(axis=1))
    parent, edge, level = spanning_tree(anchors)
    scores = np.zeros((len(anchors), len(rows)), anchors.dtype)
    slack = np.zeros(scores.shape)
    for depth in range(level.max() + 1):
        at = np.flatnonzero(level == depth)
        if depth:
            scores[at] = scores[parent[at]]
            slack[at] = slack[parent[at]] + edge[at, None] * norms * (1 + 1e-9) + 1
            open_ = np.array([overlap(i, scores[i] - slack[i], scores[i] + slack[i]) for i in at])
        if not depth or open_.mean() > MOSTLY:
            scores[at], slack[at] = anchors[at] @ rows.T, 0
            continue
        for i, some in zip(at, open_):
            scores[i, some], slack[i, some] = rows[some] @ anchors[i], 0
    return scores, slack == 0


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties by least id."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def cell(search: Callable, columns: list[str]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A grouped function that runs ``search`` for each tree of a cell's anchors over the cell's rows."""
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
            points = matrix(rows["vector"], width)
            for start in range(0, len(anchors), TREE_ANCHORS):
                tree = anchors.iloc[start:start + TREE_ANCHORS]
                own = matrix(tree["vector"], width)
                kind = np.result_type(own, points) if own.dtype == points.dtype else np.int64
                found += search(tree, own.astype(kind), rows["vec_id"].to_numpy(), rows["label"].to_numpy(), points.astype(kind))
        return pd.DataFrame(found, columns=columns)
    return run


def find_positives(n: int) -> Callable:
    """The ``n`` best rows of an anchor's own label, but for itself."""
    def search(tree, anchors, ids, labels, points):
        own = [(labels == label) & (ids != i) for i, label in zip(tree["vec_id"], tree["label"])]

        def overlap(i, lower, upper):
            if own[i].sum() <= n:
                return own[i]
            return own[i] & (upper >= np.partition(lower[own[i]], -n)[-n])
        scores, known = bounded_scores(anchors, points, overlap)
        for i, anchor in enumerate(tree["vec_id"]):
            at = np.flatnonzero(own[i] & known[i])
            for k in at[best(scores[i, at], ids[at], n)]:
                yield int(anchor), int(ids[k]), int(scores[i, k])
    return search


def find_negatives(n: int, low: int, high: int) -> Callable:
    """For each of an anchor's positives, the ``n`` best rows of other labels in its window of scores."""
    def search(tree, anchors, ids, labels, points):
        other = [labels != label for label in tree["label"]]
        wanted = [np.asarray(scores) for scores in tree["positive_scores"]]

        def overlap(i, lower, upper):
            return other[i] & np.any([(100 * upper >= low * p) & (100 * lower <= high * p) for p in wanted[i]], axis=0)
        scores, known = bounded_scores(anchors, points, overlap)
        for i, (anchor, positives) in enumerate(zip(tree["vec_id"], tree["positive_ids"])):
            at = np.flatnonzero(other[i] & known[i])
            there = scores[i, at]
            for positive, score in zip(positives, wanted[i]):
                inside = np.flatnonzero((low * score <= 100 * there) & (100 * there <= high * score))
                for k in inside[best(there[inside], ids[at[inside]], n)]:
                    yield int(anchor), int(positive), int(ids[at[k]]), int(score), int(there[k])
    return search


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and positive.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors among
    them. Components are rounded down to whole ``scale``-ths, and a score is the inner product of
    two such vectors, exact up to 9e16. Higher scores come first, ties by least ``vec_id``. An anchor's
    positives are its ``positives`` best rows of the same label. Its negatives for one of them
    are the ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. A positive without negatives gives no row. Rows without id, label or
    vector take no part, nor do those with a component that is NULL, infinite or no number. Short
    vectors count as ending in zeros. Of anchors with one id the least by label and vector counts;
    other rows that repeat an id all take part. Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_anchor.alias("_anchor"))
    path = fresh_path(spark, "scaled-vectors")
    usable.write.parquet(path)
    usable = spark.read.parquet(path)
    sizes = usable.agg(F.count("*").alias("n"), F.count_if("_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    a_block = max(1, BLOCK_VALUES // max(1, sizes["width"] or 1))
    across, down = -(-max(1, sizes["n"]) // a_block), -(-max(1, sizes["anchors"]) // a_block)
    # Every row meets every block of anchors, and every anchor every block of rows.
    dealt = (usable.drop("_anchor").withColumn("_across", F.monotonically_increasing_id() % across)
             .withColumn("_down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)).cast("array<long>"))))
    anchors = (spark.read.parquet(path).where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.*")
               .withColumn("_down", F.pmod(F.xxhash64("vec_id"), F.lit(down))))

    def over_grid(some: DataFrame, search: Callable, schema: str) -> DataFrame:
        spread = some.withColumn("_across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)).cast("array<long>")))
        names = [part.split()[0] for part in schema.split(", ")]
        return spread.groupBy("_across", "_down").cogroup(dealt.groupBy("_across", "_down")).applyInPandas(cell(search, names), schema)

    def ranked(found: DataFrame, keys: list[str], score: str, row: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    near = ranked(over_grid(anchors, find_positives(positives), "vec_id long, positive_id long, positive_score long"),
                  ["vec_id"], "positive_score", "positive_id", positives)
    listed = near.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("_near")).select(
        "vec_id", F.col("_near.positive_id").alias("positive_ids"), F.col("_near.positive_score").alias("positive_scores"))
    found = over_grid(anchors.join(listed, "vec_id"), find_negatives(negatives, low, high),
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
