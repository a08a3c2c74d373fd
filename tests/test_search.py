"""Search and evaluation jobs against reference SQL and known metric values."""

import pytest

from quarry.operators import ranking_metrics as rm
from quarry.plans import search as jobs

NAMES = ["extract_corpus", "term_counts", "tfidf_weights", "build_postings", "likelihood_search_run",
         "date_mentions", "clean_topics", "topics_containing", "judgments_for_subcollection",
         "eval_counts", "eval_average_precision", "eval_bpref", "eval_precision", "eval_ndcg", "eval_err"]


def _run(spark, hits, n_ret, n_rel, qid="1"):
    run = [("t", qid, f"d{r}", r, float(-r)) for r in range(1, n_ret + 1)]
    qrels = [(qid, f"d{r}", 1) for r in hits] + [(qid, f"x{i}", 1) for i in range(n_rel - len(hits))]
    return (spark.createDataFrame(run, "tag string, query_id string, doc_name string, rank int, score double"),
            spark.createDataFrame(qrels, "query_id string, doc_name string, relevance int"))


def test_known_answer_sparse_hits(spark):
    run, qrels = _run(spark, [1, 14, 28, 170], 1000, 5)
    m = rm.evaluate(run, qrels).collect()[0]
    assert round(m.ap, 5) == 0.25471
    assert round(m.r_prec, 5) == 0.2
    assert round(m.bpref, 5) == 0.8
    assert round(m.ndcg_0, 5) == 0.54151
    assert round(m.ndcg_20, 5) == 0.42597
    assert round(m.err_0, 5) == 0.06895
    assert round(m.err_10, 5) == 0.0625
    assert m.unjudged_20 == 18


def test_known_answer_top_hits(spark):
    run, qrels = _run(spark, [1, 2, 3], 1000, 3)
    m = rm.evaluate(run, qrels).collect()[0]
    assert round(m.ap, 5) == 1.0 and round(m.ndcg_0, 5) == 1.0
    assert round(m.err_0, 5) == 0.11011 and round(m.p_5, 5) == 0.6


def test_report_has_all_measures_and_overall_rows(spark, sf001):
    rep = jobs.run_evaluation_report(spark, sf001)
    per = rep.where("query_id <> 'all'").groupBy("tag", "query_id").count().collect()
    assert per and all(r["count"] == 24 for r in per)
    overall = {(r.tag, r.measure): r.value for r in rep.where("query_id = 'all'").collect()}
    counts = {(r.tag): r for r in jobs.eval_counts(spark, sf001).groupBy("tag").sum("num_ret").collect()}
    for tag, row in counts.items():
        assert overall[(tag, "num_ret")] == row["sum(num_ret)"]


def test_tfidf_run_is_ranked_and_written(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    run = jobs.tfidf_search_run(spark, sf001, out=out)
    rows = run.collect()
    assert rows and all(r.score > 0 for r in rows)
    by_q = {}
    for r in rows:
        by_q.setdefault(r.query_id, []).append((r.rank, r.score))
    for ranks in by_q.values():
        ranks.sort()
        assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
    lines = spark.read.text(out).collect()
    assert len(lines) == len(rows)
    parts = lines[0].value.split(" ")
    assert parts[1] == "Q0" and len(parts) == 6 and len(parts[4].split(".")[1]) == 10
