"""Article search and run evaluation jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ranking_metrics as rm
from quarry.operators import retrieval as rv
from quarry.session import fresh_path
from quarry.sources.sinks import materialize, sink_trec_run
from quarry.tables import read_table

RUN_COLUMNS = ["query_id", "doc_name", "rank", "score"]


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def extract_corpus(spark: SparkSession, root: str) -> DataFrame:
    return rv.extract_corpus(_articles(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return rv.term_counts(rv.extract_corpus(_articles(spark, root)))


def porter_stem_conflation(spark: SparkSession, root: str) -> DataFrame:
    """tf per (article_id, stem) after mapping every corpus term to its Porter stem."""
    return rv.conflate_terms(rv.term_counts(rv.extract_corpus(_articles(spark, root))))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    articles = _articles(spark, root)
    counts = rv.term_counts(rv.extract_corpus(articles))
    n_docs = articles.agg(F.count("*")).scalar()
    return rv.tfidf_weights(counts, n_docs).select("article_id", "term", "weight")


def build_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positional postings written as Parquet range-partitioned and sorted by term, then read back.

    Sorting by term lets a reader skip row groups by their term statistics.
    """
    post = rv.build_postings(rv.extract_corpus(_articles(spark, root)))
    target = out or fresh_path(spark, "postings")
    (post.repartitionByRange("term").sortWithinPartitions("term", "article_id")
     .write.mode("errorifexists").parquet(target))
    return spark.read.parquet(target)


def _named_run(ranked: DataFrame, articles: DataFrame) -> DataFrame:
    names = articles.select("article_id", F.col("name").alias("doc_name"))
    return ranked.join(names, "article_id").select(*RUN_COLUMNS)


def _write_run(spark: SparkSession, run: DataFrame, name: str, tag: str, out: str | None) -> DataFrame:
    stored = materialize(run, name)
    sink_trec_run(stored, out or fresh_path(spark, f"{name}_trec"), tag)
    return stored


def tfidf_search_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All topics ranked by stemmed TF-IDF cosine; the run is also written as TREC lines."""
    articles, topics = _articles(spark, root), read_table(spark, root, "topics")
    run = _named_run(rv.tfidf_search(articles, topics), articles)
    return _write_run(spark, run, "tfidf_run", "tfidf", out)


def likelihood_search_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 1,000 best articles per topic by Dirichlet query likelihood, also written as TREC lines."""
    articles, topics = _articles(spark, root), read_table(spark, root, "topics")
    run = _named_run(rv.likelihood_search(articles, topics), articles)
    return _write_run(spark, run, "likelihood_run", "dirichlet", out)


def clean_topics(spark: SparkSession, root: str) -> DataFrame:
    return rv.clean_topics(read_table(spark, root, "topics"))


def topics_containing(spark: SparkSession, root: str, needle: str = "the") -> DataFrame:
    return rv.topics_containing(read_table(spark, root, "topics"), needle)


def date_mentions(spark: SparkSession, root: str) -> DataFrame:
    return rv.article_date_mentions(_articles(spark, root))


def judgments_for_subcollection(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return rv.judgments_for_subcollection(read_table(spark, root, "judgments"), _articles(spark, root), n)


def _measures(spark: SparkSession, root: str) -> DataFrame:
    return rm.evaluate(read_table(spark, root, "runs"), read_table(spark, root, "judgments"))


def eval_counts(spark: SparkSession, root: str) -> DataFrame:
    return rm.eval_counts(_measures(spark, root))


def eval_precision(spark: SparkSession, root: str) -> DataFrame:
    return rm.eval_precision(_measures(spark, root))


def eval_average_precision(spark: SparkSession, root: str) -> DataFrame:
    return rm.eval_average_precision(_measures(spark, root))


def eval_ndcg(spark: SparkSession, root: str) -> DataFrame:
    return rm.eval_ndcg(_measures(spark, root))


def eval_err(spark: SparkSession, root: str) -> DataFrame:
    return rm.eval_err(_measures(spark, root))


def eval_bpref(spark: SparkSession, root: str) -> DataFrame:
    return rm.eval_bpref(_measures(spark, root))


def run_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    return rm.evaluation_report(_measures(spark, root))
