"""The jobs over the corpus tables: each applies one operator to its whole table.

Every function takes the session and a data folder and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, fingerprints, language_model, near_duplicates, ngram_join, prefix_trie, quality_rules, repeated_text,
                        source_mix, token_counts, toxicity, url_rules)

SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
BLOCKED_HOSTS = ["*pills*", "*pills*/**", "*spam*", "*spam*/**", "*casino*", "*casino*/**"]
TOKEN_LIMIT = 512
# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages that occur earlier in the corpus are cut."""
    return repeated_text.drop_repeats(read(spark, sf_dir, "documents")).drop("kept")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return token_digests(read(spark, sf_dir, "documents"))


def token_digests(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Number of tokens and digests of every document; ``carry`` names columns to keep, ``ids`` (comma-joined) among them."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = F.col("ids")
    kept = [c for c in carry if c != "ids"]
    both = byte_bpe.round_trip_column(F.col("text"), vocabulary, SPLIT_PATTERN)
    return (docs.select("doc_id", *kept, both.alias("_both")).select("doc_id", *kept, "_both.*")
            .select("doc_id", *carry, F.when(ids == "", 0).otherwise(F.size(F.split(ids, ","))).cast("long").alias("n_tokens"),
                    F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def edited_document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far fingerprints tell a document from its edited text and from the next document."""
    return fingerprints.compare_edited(read(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out from training."""
    return language_model.score_documents(
        read(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0,
        tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, sf_dir, "documents"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents joined by links of at least 80% equal five-word n-grams, from an exact join."""
    return ngram_join.linked_documents(read(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the site rules and host patterns allow or block."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES, BLOCKED_HOSTS).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 512 tokens."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (read(spark, sf_dir, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_counts.token_count(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    return (source_mix.mix_sources(read(spark, sf_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from the labels learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs, labels)
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of ``turns``, with a digest of the conversations that end in each node."""
    blocks = prefix_trie.stored(prefix_trie.conversation_blocks(turns, conversations), "conversation-blocks")
    digests = id_digests(prefix_trie.conversation_ends(blocks))
    return (prefix_trie.prefix_trie(blocks).join(digests, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def id_digests(ends: DataFrame, ids_a_row: int = 4096) -> DataFrame:
    """``node`` and SHA-256 of the decimal ``conv_id`` that end there, ascending and joined by commas.

    Ids are joined in short ranges first; a digest then reads its ranges one after the other,
    so a node where very many conversations end takes little memory.
    """
    low = F.col("conv_id") - F.pmod("conv_id", F.lit(ids_a_row))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = (ends.groupBy(F.col("node.first").alias("first"), F.col("node.second").alias("second"), low.alias("low"))
              .agg(F.array_join(ids, ",").alias("ids")))
    digests = (ranges.repartition("first", "second").sortWithinPartitions("first", "second", "low")
               .mapInPandas(digest_ranges, "first long, second long, ends_sha256 string"))
    return digests.select(F.struct("first", "second").alias("node"), "ends_sha256")


def digest_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each run of rows with an equal key."""
    key, digest = None, None
    for batch in batches:
        done = []
        for first, second, ids in zip(batch["first"], batch["second"], batch["ids"]):
            if (first, second) == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (first, second), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["first", "second", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["first", "second", "ends_sha256"])
