"""Document fingerprints from content-defined chunks.

A gear hash runs over the bytes of a text, and a chunk ends where the hash has enough zero
bits: many before the chunk reaches its normal size, fewer after, so sizes stay close to it.
As the hash sees the last WINDOW bytes only, an insertion moves the chunks around it and
leaves the others alone. A fingerprint is the set of chunk digests with their lengths, and
the containment of one text in another is the share of its length that lies in common chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16  # also the smallest chunk, so that a boundary never depends on another text
NORMAL, LARGEST = 48, 192
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)  # 7 and 5 bits
DIGEST, LENGTH = 10, 2  # hex digits of a chunk in the fingerprint
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash of the WINDOW bytes that end at each position, by doubling."""
    h, width = GEAR[data], 1
    while width < WINDOW:
        longer = h.copy()
        longer[width:] += h[:-width] << np.uint32(width)
        h, width = longer, 2 * width
    return h


def chunk_ends(places: list[int], strict: list[bool], size: int) -> Iterator[int]:
    """Where chunks end, from the places at which the loose mask fits and whether the strict one does."""
    start = 0
    for place, is_strict in zip(places, strict):
        while place - start > LARGEST:
            start += LARGEST
            yield start
        if place - start >= (WINDOW if is_strict else NORMAL):
            start = place
            yield start
    while size - start > LARGEST:
        start += LARGEST
        yield start
    if size > start:
        yield size


def fingerprints(texts: list[str]) -> list[str]:
    """The distinct chunks of each text in sorted order, each as digest and length in hex."""
    data = [t.encode() for t in texts]
    flat = np.frombuffer(b"".join(data), np.uint8)
    h = gear_hashes(flat)
    at = np.flatnonzero((h & LOOSE) == 0)
    strict = ((h[at] & STRICT) == 0).tolist()
    ends = np.cumsum([len(d) for d in data])
    cuts = np.searchsorted(at, ends).tolist()
    out, first, offset = [], 0, 0
    digest = xxhash.xxh3_64_hexdigest
    for text, last in zip(data, cuts):
        chunks, start = set(), 0
        for end in chunk_ends((at[first:last] + (1 - offset)).tolist(), strict[first:last], len(text)):
            chunks.add(f"{digest(text[start:end])[:DIGEST]}{end - start:02x}")
            start = end
        out.append("".join(sorted(chunks)))
        first, offset = last, offset + len(text)
    return out


def containment(a: str, b: str) -> float:
    """Share of the length of fingerprint ``a`` that lies in chunks of ``b``; 1 for equal ones."""
    if a == b:
        return 1.0
    width = DIGEST + LENGTH
    own = [a[i:i + width] for i in range(0, len(a), width)]
    other = {b[i:i + width] for i in range(0, len(b), width)}
    total = sum(int(c[DIGEST:], 16) for c in own)
    return sum(int(c[DIGEST:], 16) for c in own if c in other) / total if total else 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def with_next_document(docs: DataFrame, bytes_per_range: int = 32_000_000) -> DataFrame:
    """Deal documents into ranges of ``doc_id``, each followed by the first document of the next range.

    Returns ``doc_id``, ``text``, ``_range`` and ``_extra`` (true for that one more document),
    in order within each partition. Range bounds are ids that occur, so the first document of
    a range is known from its id alone and every text is shuffled once. NULL ids come first.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-2**63)).alias("_order"))
    size, least = rows.agg(F.sum(F.octet_length("text")), F.min("_order")).first()
    ranges = max(1, int((size or 0) // bytes_per_range))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx("_order", shares, 100 * ranges)).first()[0] if shares else []
    firsts = np.unique(np.array([least if least is not None else 0, *(bounds or [])], np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(order: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, order.to_numpy(), side="right") - 1
        starts = firsts[own] == order.to_numpy()
        return pd.Series([[k, (k - 1) % len(firsts)] if s else [k] for k, s in zip(own.tolist(), starts)])

    return (rows.select("*", F.posexplode(ranges_of("_order")).alias("_extra", "_range"))
            .withColumn("_extra", F.col("_extra") == 1)
            .repartition(len(firsts), "_range").sortWithinPartitions("_range", "_extra", "_order", "text"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    Returns per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (containment in the edited text) and ``near_next``
    (containment in the next document by ``doc_id``; the first follows the last). Repeated ids
    follow each other in the order of their texts. NULL texts are empty; an empty text has an
    empty fingerprint, contained in another empty one only.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(batch["doc_id"], batch["text"], batch["_range"], batch["_extra"])
            while len(held) > 1:
                size, take = 0, 0
                while take < len(held) and size < 1_000_000:
                    size += len(held[take][1])
                    take += 1
                yield describe(held[:max(take, 2)])
                held = held[max(take, 2) - 1:]

    def describe(rows: list[tuple]) -> pd.DataFrame:
        own = fingerprints([r[1] for r in rows])
        pairs = [i for i in range(len(rows) - 1) if not rows[i][3]]
        changed = [edited(rows[i][1], rows[i + 1][1]) for i in pairs]
        prints = fingerprints(changed)
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(rows[i][0]) else int(rows[i][0]) for i in pairs], "Int64"),
            "n_chars": [len(rows[i][1]) for i in pairs],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
            "fingerprint": [own[i] for i in pairs],
            "edited_fingerprint": prints,
            "near_edited": [containment(own[i], p) for i, p in zip(pairs, prints)],
            "near_next": [containment(own[i], own[i + 1]) for i in pairs]})

    return with_next_document(docs).select("doc_id", "text", "_range", "_extra").mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
