"""Clean, de-duplicate, mix and tokenize a document table, one stage after the other.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. :func:`run` writes each
stage's result as Parquet into the shared folder and reads it back as the next one's input,
so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import near_duplicates, quality_rules, queries, repeated_text, source_mix
from quarry.session import fresh_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of documents, with ``text`` taken from another column and its length renewed."""
    renewed = docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
    return renewed.select(COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return with_text(quality_rules.judge_documents(docs).where("kept"), "clean_text")


def row_key() -> Column:
    """Tells rows apart by id and text, as ids can be missing or repeated; the least id comes first, NULL last."""
    return F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64(F.coalesce("text", F.lit(""))))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id; repeated rows go too."""
    keyed = docs.withColumn("_key", row_key())
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    kept = repeated_text.drop_repeats(docs, carry=["lang", "source"])
    return with_text(kept.where(F.trim("kept") != ""), "kept")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of every document as the mix of sources takes."""
    return source_mix.apply_mix(docs).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Source and token ids of every document, their number, and digests of the ids and of what they decode to."""
    tokens = queries.token_digests(docs, carry=("source", "ids"))
    return tokens.withColumn("ids", F.when(F.col("ids") == "", F.array()).otherwise(F.split("ids", ",")).cast("array<int>"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
