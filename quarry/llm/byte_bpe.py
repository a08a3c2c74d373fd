"""Byte-level BPE encoding and decoding as recursive queries.

Each task opens an in-memory DuckDB with the merge table: every pair of tokens whose bytes
together are a token, ranked by that token's id. The distinct pieces of the task's texts
become rows of token and position. A recursive query joins neighbours to the merge table and
contracts each piece's leftmost lowest-ranked pair, until no pair of any piece is in the
table. Decoding joins ids to their bytes and aggregates them in order.

A piece takes one step for each of its merges. The rare piece of over LONG_PIECE bytes (a run
of one character, say) would hold up all others, so the tiktoken library merges it.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import duckdb
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of pieces in one encoding query, tokens in one decoding query, and pieces remembered by a task.
QUERY_BYTES, QUERY_TOKENS, REMEMBERED = 400_000, 500_000, 300_000
LONG_PIECE = 256  # also the most positions that a key of the encoding query can hold

# A row's key k is piece * 256 + position. A pair is its rank and the positions of both tokens, so the least is the next to merge.
ENCODE = """
WITH RECURSIVE parts(k, token, done) AS (
    SELECT piece::BIGINT * 256 + pos, token, false FROM single
  UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT p.k, p.token, (m.merged::BIGINT << 16) | ((p.k & 255) << 8) | (p.after_k & 255) AS pair
        FROM (SELECT k, token, lead(token) OVER w AS after, lead(k) OVER w AS after_k
              FROM parts WHERE NOT done WINDOW w AS (ORDER BY k)) p
        LEFT JOIN merges m ON m.a = p.token AND m.b = p.after AND p.k >> 8 = p.after_k >> 8),
    best AS (SELECT k >> 8 AS piece, min(pair) AS pair FROM pairs GROUP BY 1)
    SELECT p.k, CASE WHEN p.pair = b.pair THEN b.pair >> 16 ELSE p.token END::INTEGER, b.pair IS NULL
    FROM pairs p JOIN best b ON p.k >> 8 = b.piece WHERE b.pair IS NULL OR (p.k & 255) <> (b.pair & 255)))
SELECT k >> 8 AS piece, string_agg(token::VARCHAR, ',' ORDER BY k) AS ids FROM parts WHERE done GROUP BY 1
"""
DECODE = """
SELECT doc, string_agg(v.hex, '' ORDER BY t.pos) AS hex FROM tokens t JOIN vocabulary v ON v.id = t.id GROUP BY doc
"""


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class BpeDatabase:
    """The merge table and vocabulary of ``ranks``, and the queries over them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.split = regex.compile(pattern).findall
        self.single = [ranks[bytes([b])] for b in range(256)]
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = pd.DataFrame(merges, columns=["a", "b", "merged"])
        self.library = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.register("merge_rows", table)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        self.db.register("vocabulary_rows", pd.DataFrame({"id": list(ranks.values()), "hex": [t.hex() for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows")
        self.known: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def merge(self, pieces: list[str]) -> dict[str, str]:
        """The comma-joined token ids of each of the distinct ``pieces``."""
        data = [p.encode() for p in pieces]
        self.db.register("single", pa.table({
            "piece": pa.array([i for i, d in enumerate(data) for _ in d], pa.int32()),
            "pos": pa.array([k for d in data for k in range(len(d))], pa.int32()),
            "token": pa.array([self.single[b] for d in data for b in d], pa.int32())}))
        return {pieces[i]: ids for i, ids in self.db.execute(ENCODE).fetchall()}

    def encode(self, texts: list[str]) -> list[str]:
        """The token ids of each text, joined by commas."""
        split = [self.split(t) for t in texts]
        ids, short = {}, []
        for piece in dict.fromkeys(p for pieces in split for p in pieces):
            merged = self.known.get(piece) or self.older.get(piece)
            if merged:
                self.known[piece] = ids[piece] = merged
            elif len(piece.encode()) > LONG_PIECE:
                ids[piece] = ",".join(map(str, self.library.encode_ordinary(piece)))
            else:
                short.append(piece)
        size = start = 0
        for i, piece in enumerate(short):
            size += len(piece)
            if size >= QUERY_BYTES or i == len(short) - 1:
                merged = self.merge(short[start:i + 1])
                self.known.update(merged)
                ids.update(merged)
                size, start = 0, i + 1
        if len(self.known) > REMEMBERED // 2:  # pieces not seen again until the next time are forgotten
            self.older, self.known = self.known, {}
        return [",".join(map(ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[str]) -> list[bytes]:
        """The bytes of each comma-joined list of token ids."""
        out = [b""] * len(ids)
        batch, size = [], 0
        for i, text in enumerate(ids):
            batch.append((i, text))
            size += text.count(",") + 1
            if size >= QUERY_TOKENS or i == len(ids) - 1:
                lists = pa.table({"doc": [k for k, _ in batch], "ids": [t for _, t in batch]})
                self.db.register("lists", lists)
                self.db.execute("""CREATE OR REPLACE TEMP VIEW tokens AS SELECT doc, unnest(l) AS id, generate_subscripts(l, 1) AS pos
                    FROM (SELECT doc, string_split(ids, ',')::INTEGER[] AS l FROM lists WHERE ids <> '')""")
                for doc, text_hex in self.db.execute(DECODE).fetchall():
                    out[doc] = bytes.fromhex(text_hex)
                batch, size = [], 0
        return out


@functools.lru_cache(maxsize=1)
def database(vocabulary: bytes, pattern: str) -> BpeDatabase:
    return BpeDatabase(parse_ranks(vocabulary), pattern)


def batches_of(texts: list[str], most: int = 2_000_000) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``most`` characters."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def encode_column(text: Column, vocabulary_file: str, pattern: str) -> Column:
    """Token ids of each whole text, joined by commas; NULL and empty texts have none.

    ``vocabulary_file`` has a ``base64 rank`` pair a line; it is read here and sent along with
    the tasks. Every match of ``pattern`` is encoded by itself, without special tokens.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()

    @F.pandas_udf("string")
    def encode(texts: pd.Series) -> pd.Series:
        db = database(vocabulary, pattern)
        return pd.Series([ids for batch in batches_of(texts.tolist()) for ids in db.encode(batch)], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_column(ids: Column, vocabulary_file: str, pattern: str) -> Column:
    """The bytes that comma-joined token ids stand for; NULL and empty lists give no bytes."""
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series(database(vocabulary, pattern).decode(lists.tolist()), dtype=object)

    return decode(F.coalesce(ids, F.lit("")))


def round_trip_column(text: Column, vocabulary_file: str, pattern: str) -> Column:
    """``ids`` as :func:`encode_column` gives them, and ``decoded``, the bytes that these ids stand for.

    Both come from one function, so a task keeps one database.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()

    @F.pandas_udf("ids string, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        db, rows = database(vocabulary, pattern), []
        for batch in batches_of(texts.tolist()):
            ids = db.encode(batch)
            rows += zip(ids, db.decode(ids))
        return pd.DataFrame(rows, columns=["ids", "decoded"], dtype=object)

    return round_trip(F.coalesce(text, F.lit("")))
