"""Token counts without encoding: whole-token pieces count as one, only the rest is merged.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its leading blank, a
run of digits, ...) and merges each piece on its own. Most pieces of running text are one
token. Which vocabulary strings encode alone as one token is proved once per process by
encoding the whole vocabulary; a piece among them needs no merging.
"""

from __future__ import annotations

import functools
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The published split pattern of byte-level BPE vocabularies, as Python's own classes state it for PLAIN texts.
PIECES = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
# Characters that Python and the tokenizer class alike; it splits texts with any others itself.
PLAIN = re.compile(r"[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u02ff\u2010-\u2027]*")
# Merged pieces that a process remembers, and the longest one it keeps.
REMEMBERED, LONGEST = 1_000_000, 64


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceTokens(dict):
    """Tokens of each piece: 1 for the whole tokens, the rest merged when first met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.letters = tokenizer.model, byte_letters()
        strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size(with_added_tokens=False))])
        self.whole = {s: 1 for s in strings if s and "\ufffd" not in s and self.merged(s) == 1}
        self.update(self.whole)

    def merged(self, piece: str) -> int:
        return len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))

    def __missing__(self, piece: str) -> int:
        n = self.merged(piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.whole)
            self[piece] = n
        return n


class PieceCounter:
    """Counts the tokens of texts as the tokenizer of ``model`` (its JSON) gives them."""

    def __init__(self, model: str):
        spec = json.loads(model)
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be counted by pieces")
        self.tokenizer = Tokenizer.from_str(model)
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.tokens = PieceTokens(self.tokenizer)

    def pieces(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        """Tokens of one text; strings of special tokens count as that token."""
        between = self.special.split(text)
        return len(between) - 1 + sum(sum(map(self.tokens.__getitem__, self.pieces(part))) for part in between)


@functools.lru_cache(maxsize=2)
def counter_of(model: str) -> PieceCounter:
    return PieceCounter(model)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each whole text, as the ``tokenizers`` library encodes it.

    ``model_file`` is a byte-level BPE tokenizer in JSON; it is read here and sent along with
    the tasks. No begin, end or padding tokens are added and nothing is truncated. NULL
    counts as the empty text, which has no tokens.
    """
    with open(model_file, encoding="utf-8") as f:
        model = f.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = counter_of(model)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
