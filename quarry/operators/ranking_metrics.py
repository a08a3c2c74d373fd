"""Evaluation of ranked runs against relevance judgments.

One window pass per (tag, query) over the run joined with its judgments
annotates every row with the running counts the measures need; every
measure is then one grouped aggregate over that annotated table. The window
partitions hold one ranked list each, so their size is bounded by the run
depth, not by the size of the collection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION_CUTOFFS = (5, 10, 15, 20, 30, 100, 200, 500, 1000)
NDCG_CUTOFFS = (0, 5, 10, 20)
ERR_CUTOFFS = (0, 10, 20)
# ERR stop probability at grade g is (2^g - 1) / ERR_MAX_GRADE_SCALE.
ERR_MAX_GRADE_SCALE = 16.0


def judged_once(judgments: DataFrame) -> DataFrame:
    """One judgment per (query_id, doc_name); repeated lines collapse."""
    return (judgments.groupBy("query_id", "doc_name")
            .agg(F.max("relevance").alias("relevance")))


def topic_stats(qrels: DataFrame) -> DataFrame:
    """Per judged topic with at least one relevant document: R (relevant) and N (judged non-relevant)."""
    return (qrels.groupBy("query_id")
            .agg(F.count_if(F.col("relevance") >= 1).alias("R"),
                 F.count_if(F.col("relevance") < 1).alias("N"))
            .where(F.col("R") > 0))


def ideal_dcg(qrels: DataFrame, cutoffs: Sequence[int] = NDCG_CUTOFFS) -> DataFrame:
    """Per topic: the DCG of all judged grades sorted descending, at each cut-off (0 = all)."""
    w = Window.partitionBy("query_id").orderBy(F.desc("relevance"), "doc_name")
    ranked = qrels.withColumn("_i", F.row_number().over(w))
    gain = F.col("relevance") / F.log2(F.col("_i") + 1)
    aggs = [F.sum(F.when((F.lit(k) == 0) | (F.col("_i") <= k), gain).otherwise(0.0)).alias(f"idcg_{k}")
            for k in cutoffs]
    return ranked.groupBy("query_id").agg(*aggs)


def annotate_run(run: DataFrame, judgments: DataFrame) -> DataFrame:
    """Run rows of evaluated topics with grade, relevance and running counts in rank order.

    Adds: g (grade, 0 if unjudged), judged, rel, R, N, i (relevant rows up to
    and including this one), nonrel_above (judged non-relevant rows ranked
    above) and log_keep (sum of ln(1 - s) over rows ranked above, for ERR).
    """
    qrels = judged_once(judgments)
    stats = topic_stats(qrels)
    rows = (run.select("tag", "query_id", "doc_name", "rank")
            .join(stats, "query_id")
            .join(qrels, ["query_id", "doc_name"], "left"))
    g = F.coalesce(F.col("relevance"), F.lit(0))
    rows = (rows.withColumn("g", g)
            .withColumn("judged", F.col("relevance").isNotNull())
            .withColumn("rel", F.col("g") >= 1)
            .withColumn("_s", (F.pow(F.lit(2.0), F.col("g")) - 1) / ERR_MAX_GRADE_SCALE))
    upto = Window.partitionBy("tag", "query_id").orderBy("rank", "doc_name")
    inclusive = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("i", F.sum(F.col("rel").cast("int")).over(inclusive))
            .withColumn("nonrel_above", F.coalesce(
                F.sum((F.col("judged") & ~F.col("rel")).cast("int")).over(before), F.lit(0)))
            .withColumn("log_keep", F.coalesce(F.sum(F.log1p(-F.col("_s"))).over(before), F.lit(0.0)))
            .drop("relevance"))


def _rank_le(k: int):
    return F.lit(True) if k == 0 else (F.col("rank") <= k)


def measure_table(annotated: DataFrame, qrels: DataFrame) -> DataFrame:
    """All measures per evaluated (tag, query_id) as one wide row, in one aggregation."""
    rel, rank = F.col("rel"), F.col("rank")
    R = F.first("R")
    N = F.first("N")
    aggs = [
        F.count("*").alias("num_ret"), R.alias("num_rel"), N.alias("_N"),
        F.count_if(rel).alias("num_rel_ret"),
        F.count_if((rank <= 20) & ~F.col("judged")).alias("unjudged_20"),
        F.sum(F.when(rel, F.col("i") / rank).otherwise(0.0)).alias("_ap_sum"),
        F.max(F.when(rel, 1.0 / rank)).alias("_rr"),
        F.count_if(rel & (rank <= F.col("R"))).alias("_rprec_hits"),
        F.sum(F.when(rel, F.when(F.col("N") == 0, 1.0).otherwise(
            1.0 - F.least(F.col("nonrel_above"), F.col("R")) / F.least(F.col("R"), F.col("N"))))
              .otherwise(0.0)).alias("_bpref_sum"),
    ]
    for k in PRECISION_CUTOFFS:
        aggs.append((F.count_if(rel & (rank <= k)) / F.lit(float(k))).alias(f"p_{k}"))
    for k in NDCG_CUTOFFS:
        aggs.append(F.sum(F.when(_rank_le(k), F.col("g") / F.log2(rank + 1)).otherwise(0.0)).alias(f"_dcg_{k}"))
    for k in ERR_CUTOFFS:
        term = (1.0 / rank) * F.col("_s") * F.exp(F.col("log_keep"))
        aggs.append(F.sum(F.when(_rank_le(k), term).otherwise(0.0)).alias(f"err_{k}"))
    per = annotated.groupBy("tag", "query_id").agg(*aggs)
    per = per.join(ideal_dcg(qrels), "query_id")
    out = (per.withColumn("ap", F.col("_ap_sum") / F.col("num_rel"))
           .withColumn("rr", F.coalesce(F.col("_rr"), F.lit(0.0)))
           .withColumn("r_prec", F.col("_rprec_hits") / F.col("num_rel"))
           .withColumn("bpref", F.col("_bpref_sum") / F.col("num_rel")))
    for k in NDCG_CUTOFFS:
        out = out.withColumn(f"ndcg_{k}", F.col(f"_dcg_{k}") / F.col(f"idcg_{k}"))
    return out.drop(*[c for c in out.columns if c.startswith("_") or c.startswith("idcg_")])


def evaluate(run: DataFrame, judgments: DataFrame) -> DataFrame:
    """Wide table of every measure per evaluated (tag, query_id)."""
    return measure_table(annotate_run(run, judgments), judged_once(judgments))


def eval_counts(measures: DataFrame) -> DataFrame:
    return measures.select("tag", "query_id", "num_ret", "num_rel", "num_rel_ret", "unjudged_20")


def eval_average_precision(measures: DataFrame) -> DataFrame:
    return measures.select("tag", "query_id", "ap", "rr")


def eval_bpref(measures: DataFrame) -> DataFrame:
    return measures.select("tag", "query_id", "bpref")


def _long(measures: DataFrame, prefix: str, cutoffs: Sequence[int], value: str,
          extra: tuple[int, str] | None = None) -> DataFrame:
    pairs = [F.struct(F.lit(k).alias("k"), F.col(f"{prefix}{k}").alias(value)) for k in cutoffs]
    if extra is not None:
        pairs.append(F.struct(F.lit(extra[0]).alias("k"), F.col(extra[1]).alias(value)))
    return measures.select("tag", "query_id", F.inline(F.array(*pairs)))


def eval_precision(measures: DataFrame) -> DataFrame:
    """Precision at each cut-off, plus k = 0 for R-precision."""
    return _long(measures, "p_", PRECISION_CUTOFFS, "p", extra=(0, "r_prec"))


def eval_ndcg(measures: DataFrame) -> DataFrame:
    return _long(measures, "ndcg_", NDCG_CUTOFFS, "ndcg")


def eval_err(measures: DataFrame) -> DataFrame:
    return _long(measures, "err_", ERR_CUTOFFS, "err")


# Measures of the report, in report order: (name, column, summed in the overall row).
REPORT_MEASURES = (
    [("num_ret", "num_ret", True), ("num_rel", "num_rel", True), ("num_rel_ret", "num_rel_ret", True),
     ("num_unjudged_ret@20", "unjudged_20", True), ("map", "ap", False), ("R-prec", "r_prec", False),
     ("bpref", "bpref", False), ("recip_rank", "rr", False), ("ndcg", "ndcg_0", False)]
    + [(f"ndcg{k}", f"ndcg_{k}", False) for k in NDCG_CUTOFFS[1:]]
    + [("ERR", "err_0", False)] + [(f"ERR{k}", f"err_{k}", False) for k in ERR_CUTOFFS[1:]]
    + [(f"P{k}", f"p_{k}", False) for k in PRECISION_CUTOFFS])


def evaluation_report(measures: DataFrame) -> DataFrame:
    """Long report per ranker: every measure per topic, plus an 'all' row per measure.

    Counts are summed over topics in the 'all' row; every other measure is
    the mean over the evaluated topics. Columns: tag, measure, query_id, value.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("measure_no"), F.lit(name).alias("measure"),
                               F.col(col).cast("double").alias("value"), F.lit(summed).alias("summed"))
                      for i, (name, col, summed) in enumerate(REPORT_MEASURES)])
    long = measures.select("tag", "query_id", F.inline(cells))
    overall = (long.groupBy("tag", "measure_no", "measure")
               .agg(F.when(F.first("summed"), F.sum("value")).otherwise(F.avg("value")).alias("value"))
               .withColumn("query_id", F.lit("all")))
    cols = ["tag", "measure_no", "measure", "query_id", "value"]
    return long.select(*cols).unionByName(overall.select(*cols))
