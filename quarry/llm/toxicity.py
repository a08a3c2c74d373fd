"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is lower-cased and cut into n-grams of its UTF-8 bytes, hashed into a fixed number
of features; a feature is there or not. Each is scaled by the log ratio of its smoothed
shares in the two classes, and logistic regression weighs the scaled features. Features too
rare to tell, or with nearly the same share in both classes, get no weight, which keeps long
harmless texts from adding up to a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (4, 5, 6)
FEATURE_BITS = 20
FLAT_BYTES = 1_000_000  # bytes hashed at a time


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per feature, the log-count ratio times the learned weight
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        rows, features = ngram_features(texts, keep=self.weights != 0)
        return 1 / (1 + np.exp(-(self.bias + np.bincount(rows, self.weights[features], len(texts)))))


def ngram_features(texts: list[str], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text number, feature) pairs of ``texts``, of ``keep``'s features only if given."""
    found, batch, start, size = [], [], 0, 0
    for i, text in enumerate([*texts, None]):
        if batch and (text is None or size > FLAT_BYTES):
            found.append(_distinct_pairs(batch, start, keep))
            batch, start, size = [], i, 0
        if text is not None:
            batch.append(b" " + text.lower().encode() + b" ")
            size += len(batch[-1])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.concatenate(found)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _distinct_pairs(texts: list[bytes], start: int, keep: np.ndarray | None) -> np.ndarray:
    flat = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found = []
    for n in SIZES:
        if len(flat) < n:
            continue
        code = np.full(len(flat) - n + 1, n, np.uint64)
        for k in range(n):
            code = code * np.uint64(0x100000001B3) + flat[k:len(flat) - n + 1 + k]
        feature = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        at = np.arange(len(feature)) if keep is None else np.flatnonzero(keep[feature])
        row = np.searchsorted(ends, at, side="right")
        inside = at + n <= ends[row]
        found.append(((row[inside] + start) << FEATURE_BITS) | feature[at[inside]])
    pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs[np.diff(pairs, prepend=-1) != 0]


def fit_toxicity(texts: list[str], labels: list[int], least_rows: int = 5, least_ratio: float = 2.0,
                 penalty: float = 1e-3, rounds: int = 100) -> ToxicityModel:
    """Learn from texts with label 1 (toxic) or 0.

    Features of at least ``least_rows`` texts whose log-count ratio is at least
    ``least_ratio`` either way take part. With one class only, the model gives every text
    that class's share, smoothed by one text of each class.
    """
    y = np.asarray(labels, float)
    n, positives = len(y), y.sum()
    size = 1 << FEATURE_BITS
    bias = float(np.log((positives + 1) / (n - positives + 1)))
    if positives in (0, n):
        return ToxicityModel(np.zeros(size, np.float32), bias)
    rows, features = ngram_features(texts)
    with_1 = np.bincount(features, y[rows], size)
    in_all = np.bincount(features, minlength=size)
    ratio = np.log((with_1 + 0.5) / (positives + 1)) - np.log((in_all - with_1 + 0.5) / (n - positives + 1))
    used = (in_all >= least_rows) & (np.abs(ratio) >= least_ratio)
    own = used[features]
    names, column = np.unique(features[own], return_inverse=True)
    rows, values = rows[own], ratio[features[own]]
    # Accelerated gradient descent on the mean logistic loss, both classes weighing the same.
    share = np.where(y == 1, 0.5 / positives, 0.5 / (n - positives))
    norms = np.bincount(rows, values ** 2, n)
    step = 1 / (0.25 * max((share * norms).sum(), 1e-9) + penalty + 0.25)
    w, b = np.zeros(len(names)), 0.0
    w_ahead, b_ahead = w, b
    for k in range(rounds):
        z = b_ahead + np.bincount(rows, values * w_ahead[column], n)
        miss = share * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y)
        w_next = w_ahead - step * (np.bincount(column, values * miss[rows], len(names)) + penalty * w_ahead)
        b_next = b_ahead - step * miss.sum()
        pace = k / (k + 3)
        w_ahead, b_ahead = w_next + pace * (w_next - w), b_next + pace * (b_next - b)
        w, b = w_next, b_next
    weights = np.zeros(size, np.float32)
    weights[names] = ratio[names] * w
    return ToxicityModel(weights, float(b))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 3000) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    Those with the smallest hash of their id are taken, the same in every run. They are chosen
    by id alone, so that only their texts travel. NULL texts are empty; rows without a label or
    an id are left out.
    """
    chosen = (labels.where("toxic IS NOT NULL").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows))
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic", "text").limit(most_rows).toPandas())
    return fit_toxicity(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that each whole text is toxic; NULL is scored as the empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(F.coalesce(text, F.lit("")))
