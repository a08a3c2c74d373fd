"""Undirected friendship graph: canonical edges and degrees.

Hub nodes take a large share of edge ends, so degrees are counted with a
plain grouped count: partial counts are combined on each map task before
the shuffle, and a hub sends one partial row per task, not one per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per undirected pair (node_a <= node_b); repeats and reversals collapse."""
    return (edges.select(F.least(src, dst).alias("node_a"), F.greatest(src, dst).alias("node_b"))
            .distinct())


def node_degrees(edges: DataFrame) -> DataFrame:
    """Degree per node over canonical pairs; a self-loop adds 2."""
    ends = canonical_edges(edges).select(F.explode(F.array("node_a", "node_b")).alias("node_id"))
    return ends.groupBy("node_id").agg(F.count("*").alias("degree"))


def max_degree_node(edges: DataFrame) -> DataFrame:
    """The node of largest degree, ties to the smallest id (a top-1 over the degree table)."""
    return node_degrees(edges).orderBy(F.desc("degree"), F.asc("node_id")).limit(1)
