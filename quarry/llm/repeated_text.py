"""Remove repeated passages: every byte covered by a 100-byte string that also starts earlier.

Equal strings are brought together by an anchor: the 32-byte piece with the least hash among
those inside the string. Only strings whose anchor occurs more than once can repeat, so only
their surroundings travel, grouped by anchor. Each task then orders the suffixes that start
in them like a suffix array: a multikey sort by eight bytes at a time down to a shallow
depth, and blind tries, which look only where the members of a group first differ, for the
groups with longer common prefixes. Suffixes that stay together for 100 bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LENGTH, ANCHOR = 100, 32
STARTS = LENGTH - ANCHOR + 1  # places of an anchor within a string
SHALLOW_WORDS = 2             # eight-byte words compared before the tries
COMMON_ANCHOR = 2000          # anchors seen more often are grouped by whole strings
TASK_BYTES = 4_000_000        # surroundings ordered at a time
TABLE = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)


def anchor_windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash, position, and first and last start of the strings they stand for."""
    n = len(text) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    h, width = TABLE[np.frombuffer(text, np.uint8)], 1
    while width < ANCHOR:  # hash of 2 * width bytes from two of width bytes
        h = (h[:-width] ^ (h[:-width] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + h[width:]
        width *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    # The upper half of the hash over the position: the least of these is the leftmost least hash.
    least, span = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64), 1
    while span < STARTS:
        gap = min(span, STARTS - span)
        least = np.minimum(least[:-gap], least[gap:])
        span += gap
    least = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return h[least[first]], least[first], first, np.append(first[1:], n) - 1


def eight_bytes(flat: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    word = np.zeros(len(flat), np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k:k + len(flat)]
    return word


def split_groups(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and key, and number the groups of equal pairs that have several members."""
    order = np.lexsort((key, group)) if len(group) and group[-1] else np.argsort(key)
    new = (np.diff(group[order], prepend=-1) != 0) | (np.diff(key[order], prepend=~key[order[:1]]) != 0)
    number = np.cumsum(new) - 1
    several = np.bincount(number)[number] > 1
    return order[several], number[several]


def equal_suffixes(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` begin equal strings of LENGTH bytes: their positions in ``starts`` and group numbers."""
    word = eight_bytes(flat)
    member, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(SHALLOW_WORDS):
        order, group = split_groups(group, word[starts[member] + 8 * depth])
        member = member[order]
    depths = np.array([*range(8 * SHALLOW_WORDS, LENGTH - 8, 8), LENGTH - 8])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    finished = 0
    while len(member):
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        leader = np.repeat(member[heads], np.diff(np.append(heads, len(member))))
        differs = np.full(len(member), len(depths))
        for k in range(len(depths) - 1, -1, -1):
            differs[word[starts[member] + depths[k]] != word[starts[leader] + depths[k]]] = k
        number = np.cumsum(np.diff(group, prepend=-1) != 0) - 1
        branch = np.minimum.reduceat(differs, heads)[number]  # where the trie of the group branches first
        same = branch == len(depths)
        done.append((member[same], number[same] + finished))
        finished += len(heads)
        member, group, branch = member[~same], number[~same], branch[~same]
        if len(member):
            order, group = split_groups(group, word[starts[member] + depths[branch]])
            member = member[order]
    return tuple(np.concatenate(x) if done else np.zeros(0, np.int64) for x in zip(*done)) if done else (member, group)


def later_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the strings in ``rows`` (doc_id, key, start, context) that another row has earlier."""
    rows = rows.drop_duplicates(["group", "key", "start"]).reset_index(drop=True)
    contexts = rows["context"].tolist()
    sizes = np.array([len(c) for c in contexts])
    offsets, counts = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    member, group = equal_suffixes(np.frombuffer(b"".join(contexts), np.uint8), offsets[row] + within)
    document = rows.groupby(["doc_id", "key"], dropna=False, sort=True).ngroup().to_numpy()
    at = rows["start"].to_numpy()[row[member]] + within[member]
    order = np.lexsort((at, document[row[member]], group))
    later = member[order][np.diff(group[order], prepend=-1) == 0]
    later.sort()
    joined = (np.diff(later, prepend=-2) == 1) & (np.diff(row[later], prepend=-1) == 0)
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(later))[:len(first)] - 1
    start = rows["start"].to_numpy()[row[later[first]]]
    return pd.DataFrame({"key": rows["key"].to_numpy()[row[later[first]]], "start": start + within[later[first]],
                         "end": start + within[later[last]] + LENGTH})


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span to others in ascending order, joined to the last one where they touch."""
    if spans and start <= spans[-1][1]:
        start, end = spans[-1][0], max(end, spans.pop()[1])
    spans.append((start, end))


def in_whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup rows sorted by ``group`` so that no group is split, in frames of about TASK_BYTES."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["context"].str.len().sum())
        if size >= TASK_BYTES:
            rows = pd.concat(held, ignore_index=True)
            whole = rows["group"] != rows["group"].iloc[-1]
            if whole.any():
                yield rows[whole].reset_index(drop=True)
                rows = rows[~whole].reset_index(drop=True)
            held, size = [rows], int(rows["context"].str.len().sum())
    if held:
        yield pd.concat(held, ignore_index=True)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key`` and ``spans`` (start and end of each removable stretch, in bytes) of documents that repeat something.

    ``docs`` has ``doc_id``, ``text`` (not NULL) and ``key``, a hash of both.
    """
    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start:start + 500]
                found = [anchor_windows(text.encode()) for text in some["text"]]
                yield pd.DataFrame({"anchor": np.concatenate([f[0] for f in found]).view(np.int64),
                                    "key": np.repeat(some["key"].to_numpy(), [len(f[0]) for f in found]),
                                    "first": np.concatenate([f[2] for f in found]).astype(np.int32)})

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # In order, so that what was seen is earlier: only the first of equal surroundings has to travel.
            rows, seen = [], set()
            batch = batch.drop_duplicates("key").sort_values(["doc_id", "key"])
            for doc_id, key, text, firsts, common in zip(*(batch[c] for c in ("doc_id", "key", "text", "firsts", "common"))):
                data, repeated = text.encode(), []
                anchor, _, first, last = anchor_windows(data)
                wanted = dict(zip(firsts.tolist(), common.tolist()))
                for a, f, l in zip(anchor.view(np.int64).tolist(), first.tolist(), last.tolist()):
                    if f not in wanted:
                        continue
                    context = data[f:l + LENGTH]
                    if context in seen:
                        add_span(repeated, f, l + LENGTH)
                        continue
                    seen.add(context)
                    if not wanted[f]:
                        rows.append((a, doc_id, key, f, None, context))
                        continue
                    for p in range(f, l + 1):
                        string = data[p:p + LENGTH]
                        if string in seen and string != context:
                            add_span(repeated, p, p + LENGTH)
                        else:
                            seen.add(string)
                            group = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "big", signed=True)
                            rows.append((group, doc_id, key, p, None, string))
                rows += [(key, doc_id, key, start, end, None) for start, end in repeated]
            yield pd.DataFrame(rows, columns=["group", "doc_id", "key", "start", "end", "context"]).astype({"end": "Int64"})

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_whole_groups(batches):
            found = rows["context"].isna()
            yield rows.loc[found, ["key", "start", "end"]]
            if (~found).sum() > 1:
                yield later_repeats(rows[~found])

    anchors = docs.select("key", "text").mapInPandas(find_anchors, "anchor long, key long, first int")
    seen = (anchors.withColumn("_n", F.count("*").over(Window.partitionBy("anchor"))).where("_n > 1")
            .groupBy("key").agg(F.collect_list(F.struct("first", (F.col("_n") > COMMON_ANCHOR).alias("common"))).alias("_a"))
            .select("key", F.col("_a.first").alias("firsts"), F.col("_a.common").alias("common")))
    return (docs.join(seen, "key").select("doc_id", "key", "text", "firsts", "common")
            .mapInPandas(surroundings, "group long, doc_id long, key long, start long, end long, context binary")
            .repartition("group").sortWithinPartitions("group")
            .mapInPandas(repeats, "key long, start long, end long")
            .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))


def document_key(text: Column) -> Column:
    return F.xxhash64("doc_id", text)


def drop_repeats(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cut from every document what an earlier string of 100 bytes already says.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches), ``kept_sha256``, ``kept`` (the remaining
    text, without characters that a cut splits) and the columns named in ``carry``.
    Earlier means a smaller ``doc_id``, or an earlier start in the same document; NULL ids come
    last, and different texts under one id count in a fixed order of their own. Rows repeated
    with id and text are one document and are cut alike. Strings may overlap and are judged on
    the input. NULL texts are empty; texts under 100 bytes stay as they are.
    """
    def cut(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, all_spans):
            data = text.encode()
            kept, end, stretches = [], 0, 0
            for span in spans if spans is not None else ():
                start = span["start"]
                if start > end or not stretches:
                    kept.append(data[end:start])
                    stretches += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(kept), stretches, hashlib.sha256(kept).hexdigest(),
                         kept.decode(errors="ignore")))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    body = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", body.alias("text"), document_key(body).alias("key"), *carry)
    result = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    spans = repeated_spans(keyed.select("doc_id", "text", "key"))
    return keyed.join(spans, "key", "left").select("doc_id", result("text", "spans").alias("_cut"), *carry).select(
        "doc_id", "_cut.*", *carry)
