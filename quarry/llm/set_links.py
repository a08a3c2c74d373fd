"""Links between documents whose sets of n-grams are similar, and the classes that links form.

A set travels as its sorted codes, packed into bytes. Sets are compared pair by pair, or two
blocks of them at a time with matrix products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path

COLUMNS = 4096                    # n-grams in one matrix product
RANGES = np.arange(1, 16, dtype=np.uint64) << np.uint64(44)


def pack(codes: np.ndarray) -> bytes:
    """Sorted 64-bit codes by their first 48 bits."""
    return (codes >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def similar(percent: int) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """Whether two sets are similar enough, from counts in ranges of codes and then exactly."""
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = unpack(a), unpack(b)
            total = len(a) + len(b)
            needed = -(-percent * total // (100 + percent))  # n-grams in common
            apart = np.diff(np.searchsorted(a, RANGES) - np.searchsorted(b, RANGES), prepend=0, append=len(a) - len(b))
            if np.abs(apart).sum() > total - 2 * needed:
                out.append(False)
                continue
            both = np.sort(np.concatenate([a, b]))
            out.append(int((both[1:] == both[:-1]).sum()) >= needed)
        return pd.Series(out, dtype=bool)
    return run


def link_block(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links that join the same documents as all similar pairs between a cell's two blocks do.

    ``first`` marks the rows of the first block; a cell with one block compares it with itself.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        size, content = rows["n"].to_numpy(), rows["content"].to_numpy()
        left, right = np.flatnonzero(rows["first"]), np.flatnonzero(~rows["first"])
        right = right if len(right) else left
        codes, owner = unpack(b"".join(rows["codes"])), np.repeat(np.arange(len(rows)), size)
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        start = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
        length = np.diff(start, append=len(codes))
        owner = owner[np.repeat(length > 1, length)]  # n-grams of one document alone don't matter
        column = np.repeat(np.arange((length > 1).sum()), length[length > 1])
        common = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            inside = slice(*np.searchsorted(column, [at, at + COLUMNS]))
            has = np.zeros((len(rows), COLUMNS), np.float32)
            has[owner[inside], column[inside] - at] = 1
            common += has[left] @ has[right].T
        linked = common >= -(-percent * (size[left][:, None] + size[right]) // (100 + percent))
        label, before = np.arange(len(rows)), None
        while before is None or (label != before).any():
            before = label.copy()
            label[left] = np.minimum(label[left], np.where(linked, label[right], len(rows)).min(axis=1, initial=len(rows)))
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(rows)).min(axis=0, initial=len(rows)))
            label = label[label]
        moved = np.flatnonzero(label != np.arange(len(rows)))
        return pd.DataFrame({"a": content[moved], "b": content[label[moved]]})
    return run


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    A loop over checkpoints would hand ever longer column constraints from plan to plan; a
    table read from files has none.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (its class's least node) for every node of ``links`` (``a``, ``b``).

    Every node takes the least label around it and then its label's label, until none changes.
    The joins are merges: broadcasts of every step would pile up in the driver's memory.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ways)).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")),
                    "labels")
    while True:
        around = (both.join(labels.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("_near")))
        nearer = (labels.join(around.hint("merge"), F.col("node") == F.col("a"))
                  .select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("label")))
        jumps = nearer.select(F.col("node").alias("_via"), F.col("label").alias("_next"))
        after = stored(nearer.join(jumps.hint("merge"), F.col("label") == F.col("_via"), "left")
                       .select("node", "_old", F.least("label", F.coalesce("_next", "label")).alias("label")), "labels")
        labels = after.drop("_old")
        if after.where("label <> _old").isEmpty():
            return labels
