"""Text retrieval over an article corpus: corpus extraction, postings, TF-IDF and query likelihood.

All topics are scored at once: topic terms (a small table) join the
postings on the term, scores are summed per (topic, article), and ranks come
from a window per topic. Stemming runs once per distinct term. Hot terms
that occur in most articles are handled by the join strategy: the topic
side is broadcast when its measured size allows, so no shuffle partition
holds a whole hot term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.porter import with_stem
from quarry.functions.text import clean_topic, date_mentions, tag_block, tokens
from quarry.operators.ordering import ordered_index
from quarry.sources.sinks import materialize

DIRICHLET_MU = 1500.0
# Collection frequency assumed for a topic term that never occurs in the corpus.
UNSEEN_CF = 0.5
# Decimal places kept in ranked scores (the precision of written runs).
SCORE_DECIMALS = 10


def extract_corpus(articles: DataFrame, tag: str = "pre") -> DataFrame:
    """article_id, name and the body text inside the first ``<tag>`` block ('' when absent)."""
    return articles.select("article_id", "name", tag_block("raw", tag).alias("text"))


def token_rows(corpus: DataFrame, id_col: str = "article_id") -> DataFrame:
    """One row per token occurrence: id, pos (0-based), term, plus the document length."""
    toks = corpus.select(id_col, tokens(F.col("text")).alias("_t"))
    return toks.select(id_col, F.size("_t").alias("doc_len"), F.posexplode("_t").alias("pos", "term"))


def term_counts(corpus: DataFrame) -> DataFrame:
    """tf per (article_id, term); articles without tokens give no rows."""
    toks = corpus.select("article_id", F.explode(tokens(F.col("text"))).alias("term"))
    return toks.groupBy("article_id", "term").agg(F.count("*").alias("tf"))


def stem_table(terms: DataFrame, store: bool = True) -> DataFrame:
    """Distinct terms with their Porter stems, stored once as a table by default.

    The stem dictionary is as large as the vocabulary, far smaller than the
    postings; storing it keeps the stemmer's long expressions out of every
    plan that reuses the dictionary.
    """
    stems = with_stem(terms.select("term").distinct())
    return materialize(stems, "stems") if store else stems


def conflate_terms(counts: DataFrame, stems: DataFrame | None = None) -> DataFrame:
    """Re-count tf per (article_id, stem); ``stems`` maps term to stem (Porter by default).

    Columns: article_id, stem, tf, n_terms (distinct word forms merged).
    """
    stems = stems if stems is not None else stem_table(counts)
    joined = counts.join(stems.select("term", "stem"), "term")
    return joined.groupBy("article_id", "stem").agg(F.sum("tf").alias("tf"),
                                                    F.count("*").alias("n_terms"))


def build_postings(corpus: DataFrame) -> DataFrame:
    """Positional postings: term, article_id, tf, sorted positions, doc_len, df and cf."""
    occ = token_rows(corpus)
    post = (occ.groupBy("term", "article_id")
            .agg(F.count("*").alias("tf"), F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
                 F.first("doc_len").cast("bigint").alias("doc_len")))
    stats = post.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("cf"))
    return post.join(stats, "term").select("term", "article_id", "tf", "positions", "doc_len", "df", "cf")


def idf(df_col, n_docs):
    """Smoothed inverse document frequency ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def tfidf_weights(counts: DataFrame, n_docs, term_col: str = "term") -> DataFrame:
    """Unit-length TF-IDF weights per (article_id, term) from tf counts.

    ``n_docs`` is the number of articles (a Column, e.g. a scalar subquery),
    empty ones included.
    """
    dfs = counts.groupBy(term_col).agg(F.count("*").alias("df"))
    raw = counts.join(dfs, term_col).withColumn("_w", F.col("tf") * idf(F.col("df"), n_docs))
    norms = raw.groupBy("article_id").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return (raw.join(norms, "article_id")
            .select("article_id", term_col, (F.col("_w") / F.col("_norm")).alias("weight"), "df"))


def topic_terms(topics: DataFrame) -> DataFrame:
    """Cleaned, tokenized topics: query_id, term, qtf (occurrences in the topic)."""
    toks = topics.select("query_id", F.explode(tokens(clean_topic(F.col("text")))).alias("term"))
    return toks.groupBy("query_id", "term").agg(F.count("*").alias("qtf"))


def rank_scores(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Rank from 1 per query by descending score, ties by ascending article_id.

    Scores are first rounded to ``SCORE_DECIMALS`` places, so scores that are
    equal in exact arithmetic but differ in the last bits of floating point
    (different summation orders) tie and fall back to article_id.
    With ``k`` a filtered row_number keeps the k best (planned as a per-partition
    group limit before the shuffle); without it the bucketed numbering of
    :func:`ordered_index` spreads a query with many matches over many tasks. It reads the
    scores several times, so they are stored first.
    """
    scores = scores.withColumn("score", F.round("score", SCORE_DECIMALS))
    if k is not None:
        w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("article_id"))
        return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
            .withColumn("rank", F.col("rank").cast("int"))
    ranked = ordered_index(materialize(scores, "scores"), [("score", False), ("article_id", True)], name="rank",
                           partition_by=["query_id"], start=1)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def tfidf_search(articles: DataFrame, topics: DataFrame, k: int | None = None) -> DataFrame:
    """Cosine of each topic with each article over Porter-stemmed TF-IDF vectors.

    Topic stems are weighted by the corpus document frequency; stems absent
    from the corpus are dropped before the topic vector is normalized.
    Returns query_id, article_id, score for scores above 0, ranked.
    """
    corpus = extract_corpus(articles)
    counts = term_counts(corpus)
    qterms = topic_terms(topics)
    stems = stem_table(counts.select("term").unionByName(qterms.select("term")))
    doc_stems = conflate_terms(counts, stems).withColumnRenamed("stem", "term")
    n_docs = articles.agg(F.count("*")).scalar()
    weights = tfidf_weights(doc_stems, n_docs)
    corpus_df = weights.select("term", "df").distinct()
    q = (qterms.join(stems, "term").groupBy("query_id", "stem").agg(F.sum("qtf").alias("qtf"))
         .withColumnRenamed("stem", "term").join(corpus_df, "term")
         .withColumn("_w", F.col("qtf") * idf(F.col("df"), n_docs)))
    qnorm = q.groupBy("query_id").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_qn"))
    qvec = q.join(qnorm, "query_id").select("query_id", "term", (F.col("_w") / F.col("_qn")).alias("wq"))
    scores = (qvec.join(weights.select("article_id", "term", "weight"), "term")
              .groupBy("query_id", "article_id").agg(F.sum(F.col("wq") * F.col("weight")).alias("score"))
              .where(F.col("score") > 0))
    return rank_scores(scores, k)


def likelihood_search(articles: DataFrame, topics: DataFrame, mu: float = DIRICHLET_MU,
                      k: int = 1000) -> DataFrame:
    """Dirichlet-smoothed query likelihood, the k best articles per topic.

    score = mean over topic tokens t of ln((tf + mu * cf / C) / (len + mu)),
    computed sparsely as (per-topic constant + sum over matched tokens of
    ln(1 + tf * C / (mu * cf))) / |q| - ln(len + mu), so only postings that
    match a topic term are touched. Articles without a topic token are not scored.
    """
    corpus = extract_corpus(articles)
    counts = term_counts(corpus)
    lens = counts.groupBy("article_id").agg(F.sum("tf").alias("doc_len"))
    total = counts.agg(F.sum("tf")).scalar()
    cfs = counts.groupBy("term").agg(F.sum("tf").alias("cf"))
    qterms = topic_terms(topics).join(cfs, "term", "left") \
        .withColumn("cf", F.coalesce(F.col("cf").cast("double"), F.lit(UNSEEN_CF)))
    qconst = (qterms.groupBy("query_id")
              .agg(F.sum(F.col("qtf") * F.log(F.lit(mu) * F.col("cf") / total)).alias("_const"),
                   F.sum("qtf").alias("_qlen")))
    matched = (qterms.join(counts, "term")
               .groupBy("query_id", "article_id")
               .agg(F.sum(F.col("qtf") * F.log1p(F.col("tf") * total / (F.lit(mu) * F.col("cf"))))
                    .alias("_m")))
    scores = (matched.join(qconst, "query_id").join(lens, "article_id")
              .select("query_id", "article_id",
                      ((F.col("_const") + F.col("_m")) / F.col("_qlen")
                       - F.log(F.col("doc_len") + F.lit(mu))).alias("score")))
    return rank_scores(scores, k)


def clean_topics(topics: DataFrame) -> DataFrame:
    return topics.select("query_id", clean_topic(F.col("text")).alias("text"))


def topics_containing(topics: DataFrame, needle: str = "the") -> DataFrame:
    """Number of topics whose text contains ``needle`` (case-sensitive) and their sorted ids."""
    hits = topics.where(F.col("text").contains(needle))
    return hits.agg(F.count("*").alias("n_topics"),
                    F.array_sort(F.collect_list("query_id")).alias("query_ids"))


def article_date_mentions(articles: DataFrame) -> DataFrame:
    """Every 'Month digits' mention in the raw article text, numbered in order per article."""
    return articles.select("article_id", F.posexplode(date_mentions(F.col("raw"))).alias("pos", "mention")) \
        .withColumn("pos", F.col("pos").cast("int"))


def judgments_for_subcollection(judgments: DataFrame, articles: DataFrame, n: int = 100) -> DataFrame:
    """Judgment lines whose doc_name is the name of one of the ``n`` smallest-id articles.

    The sub-collection has at most ``n`` rows, so it is broadcast; every
    matching line is kept once per occurrence.
    """
    sub = articles.orderBy("article_id").limit(n).select(F.col("name").alias("doc_name"))
    return judgments.join(F.broadcast(sub), "doc_name", "left_semi") \
        .select("query_id", "doc_name", "relevance")
