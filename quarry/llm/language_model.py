"""Language-model scores: corpus word counts mixed with a self-attention model over subwords.

Word counts come from every training document. They give each word its smoothed share and
each subword its frequency. The attention model spells words out in subwords, so it can
also tell likely unseen words from unlikely ones. A word's probability is the mean of both.

The attention model learns from every training document, too. The documents are dealt into
rounds and parts. In a round, each part's task goes on from the same weights over its own
texts, and the mean of what the tasks learned is where the next round starts.

Texts are dealt into blocks of bounded size. A block's own words travel to the counts and
come back with them, so no task holds the vocabulary of the corpus.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.attention_model import WIDTH, AttentionModel, SubwordClasses
from quarry.session import fresh_path

WORD = re.compile("[^ \t-\r]+")
BLOCK_BYTES = 8_000_000
SMOOTHING = 0.1
ROUNDS = 4         # of learning; in one, a task learns from about BLOCK_BYTES of text
LEAST_STEPS = 600  # of all rounds together; a small corpus is read several times for them


@functools.lru_cache(maxsize=1)
def subwords_of(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("subwords", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def spell(words: list[str], vocabulary: bytes, pattern: str) -> list[list[int]]:
    """Subword ids of each word, A-Z lower-cased, with a blank before it."""
    encode = subwords_of(vocabulary, pattern).encode_ordinary
    return [encode(" " + w.encode().lower().decode()) for w in words]


def subwords_in(texts: list[str], vocabulary: bytes, pattern: str) -> list[np.ndarray]:
    """The subword ids of each text's words in turn."""
    number: dict[str, int] = {}
    texts_words = [[number.setdefault(w, len(number)) for w in WORD.findall(t)] for t in texts]
    spelled = spell(list(number), vocabulary, pattern)
    return [np.fromiter(itertools.chain.from_iterable(map(spelled.__getitem__, words)), np.int64) for words in texts_words]


def learn_round(model: AttentionModel, docs: DataFrame, number: int, vocabulary: bytes, pattern: str) -> int:
    """Let a task for each ``part`` of ``docs`` go on from ``model``, then add the mean change to it; returns the tokens seen."""
    before, classes = model.table, model.by

    def learn(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        own = AttentionModel(classes)
        own.table[:] = before
        texts = [classes.number[t] for t in subwords_in(sorted(part["text"]), vocabulary, pattern)]
        own.learn(texts, LEAST_STEPS // ROUNDS, number / ROUNDS, (number + 1) / ROUNDS, seed=int(key[0]))
        found = np.flatnonzero(own.seen)
        return as_frame(found, own.seen[found], own.table[found] - before[found])

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, change = np.zeros(len(before), np.int64), np.zeros(before.shape)
        for batch in batches:
            n = batch["seen"].to_numpy()
            np.add.at(seen, batch["row"].to_numpy(), n)
            np.add.at(change, batch["row"].to_numpy(), as_rows(batch["change"]) * n[:, None])
        found = np.flatnonzero(seen)
        yield as_frame(found, seen[found], change[found] / seen[found, None])

    columns = "row int, seen long, change binary"
    mean = docs.groupBy("part").applyInPandas(learn, columns).repartition("row").mapInPandas(average, columns).toPandas()
    if mean.empty:
        return 0
    model.table[mean["row"].to_numpy()] += as_rows(mean["change"])
    return int(mean["seen"].max())


def as_frame(row: np.ndarray, seen: np.ndarray, change: np.ndarray) -> pd.DataFrame:
    """Changes of table rows, in half precision, as many tasks send them."""
    return pd.DataFrame({"row": row, "seen": seen, "change": [r.tobytes() for r in change.astype(np.float16)]})


def as_rows(change: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(change), np.float16).reshape(-1, WIDTH).astype(np.float32)


def train_on_all(model: AttentionModel, docs: DataFrame, n_bytes: int, vocabulary: bytes, pattern: str) -> int:
    """Train ``model`` on every text of ``docs``, about ``n_bytes`` long; returns the number of tokens learned from.

    No text travels to the driver, only the mean change of each row of the model's table.
    """
    parts = ROUNDS * (1 + n_bytes // (ROUNDS * BLOCK_BYTES))
    dealt = docs.select("text", F.pmod(F.xxhash64("text", "doc_id"), F.lit(parts)).cast("int").alias("part"))
    return sum(learn_round(model, dealt.where(F.col("part") % ROUNDS == number), number, vocabulary, pattern)
               for number in range(ROUNDS))


def count_words(docs: DataFrame, blocks: int) -> DataFrame:
    """For every block and word of it: ``count``, its training occurrences in the whole corpus.

    Words that differ in the case of A-Z only share a count. ``first`` marks one row of each.
    """
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    same = Window.partitionBy("_lower")
    return (docs.repartition(blocks, "block").select("block", F.col("held_out"), F.explode(F.split("text", "[ \\t-\\r]+")).alias("word"))
            .where("word <> ''").groupBy("block", "word").agg(F.sum((~F.col("held_out")).cast("long")).alias("_own"))
            .withColumn("_lower", lowered)
            .select("block", "word", F.sum("_own").over(same).alias("count"),
                    (F.row_number().over(same.orderBy("block", "word")) == 1).alias("first")))


def score_documents(docs: DataFrame, held_out: Column, vocabulary_file: str, pattern: str) -> DataFrame:
    """Score every document with a model that learns from those where ``held_out`` is not true.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that training documents have), ``train_tokens``,
    ``base_score`` (log10 of the smoothed word shares) and ``score`` (log10 probability by the
    mixed model). NULL texts are empty: one end token. Without training documents nothing is
    known. Counts and attention weights come from all training documents.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size, ends = rows.agg(F.sum(F.octet_length("text")), F.sum((~F.col("held_out")).cast("long"))).first()
    blocks, ends = 1 + (size or 0) // BLOCK_BYTES, ends or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    path = fresh_path(spark, "word-counts")
    count_words(rows, blocks).write.parquet(path)
    words = spark.read.parquet(path)

    def count_subwords(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = spell(batch["word"].tolist(), vocabulary, pattern)
            total = np.bincount(np.concatenate([*ids, []]).astype(np.int64), np.repeat(batch["count"], [len(i) for i in ids]))
            found = np.flatnonzero(total)
            yield pd.DataFrame({"subword": found, "n": total[found].astype(np.int64)})

    known = words.where("first AND count > 0")
    total, distinct = known.agg(F.sum("count"), F.count("*")).first()
    total, distinct = (total or 0) + ends, distinct + (ends > 0)
    counts = np.zeros(len(vocabulary.splitlines()) + 1)
    for subword, n in known.select("word", "count").mapInPandas(count_subwords, "subword long, n long").groupBy("subword").agg(
            F.sum("n")).collect():  # at most one row per vocabulary entry
        counts[subword] = n
    model = AttentionModel(SubwordClasses.from_counts(counts))
    train_on_all(model, rows.where("NOT held_out AND text <> ''"), size or 0, vocabulary, pattern)
    share = np.log10(total + SMOOTHING * (distinct + 1)) if total else np.log10(SMOOTHING)

    def score(_: tuple, block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        number = {w: i for i, w in enumerate(known["word"])}
        count = np.append(known["count"].to_numpy(np.int64), ends)
        base = np.log10(count + SMOOTHING) - share
        spelled = spell(known["word"].tolist(), vocabulary, pattern)
        lengths = np.array([len(s) for s in spelled] + [1])
        flat = np.concatenate([*spelled, []]).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        numbers = model.by.number[flat]
        out = []
        for start in range(0, len(block), 100):
            some = block.iloc[start:start + 100]
            tokens = [np.array([*map(number.__getitem__, WORD.findall(t)), len(number)]) for t in some["text"]]
            every = np.concatenate(tokens)
            size = lengths[every]
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begins[every], size)
            owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
            inner = every[np.repeat(np.arange(len(every)), size)] != len(number)
            cuts = np.cumsum(np.bincount(owner, size * (every != len(number)), len(tokens))).astype(np.int64)
            steps = model.log_probabilities(np.split(numbers[at[inner]], cuts[:-1]))
            spelled_out = np.add.reduceat(steps.astype(float), np.cumsum(size) - size) / np.log(10)
            mixed = np.logaddexp(base[every] * np.log(10), spelled_out * np.log(10)) / np.log(10) + np.log10(0.5)
            out.append(pd.DataFrame({
                "doc_id": some["doc_id"].astype("Int64"), "held_out": some["held_out"], "n_tokens": [len(t) for t in tokens],
                "n_known": np.bincount(owner, count[every] > 0, len(tokens)).astype(np.int64), "train_tokens": total,
                "base_score": np.bincount(owner, base[every], len(tokens)), "score": np.bincount(owner, mixed, len(tokens))}))
        return pd.concat(out) if out else pd.DataFrame(columns=SCORES)

    return rows.groupBy("block").cogroup(words.select("block", "word", "count").groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


SCORES = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
