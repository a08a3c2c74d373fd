"""URL filter: glob rules simulated all at once by a bit-parallel automaton.

Every glob becomes a run of bits, one for its start and one after each literal. A
Shift-And step moves the bits of all globs over one byte of the URL, for a whole batch of
URLs together, so the cost of a URL does not depend on how many rules there are beyond
the number of 64-bit words their bits fill.

Glob syntax: ``*`` is any run without ``/``, ``**`` any run, ``?`` one byte but ``/``;
everything else stands for itself.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLASH = ord("/")


class GlobAutomaton:
    """Shift-And masks of many globs, packed into as many 64-bit words as they need."""

    def __init__(self, globs: Sequence[str]):
        steps: list[np.ndarray | None] = []  # bytes that lead to each bit from the one before
        stays: list[np.ndarray] = []         # bytes over which each bit stays set
        starts, ends = [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)
            stays.append(np.zeros(256, bool))
            text, i = glob.encode(), 0
            while i < len(text):
                if text[i:i + 2] == b"**":
                    stays[-1][:] = True
                    i += 2
                    continue
                if text[i:i + 1] == b"*":
                    stays[-1] |= np.arange(256) != SLASH
                    i += 1
                    continue
                steps.append(np.arange(256) != SLASH if text[i:i + 1] == b"?" else np.arange(256) == text[i])
                stays.append(np.zeros(256, bool))
                i += 1
            ends.append(len(steps) - 1)
        words = max(1, -(-len(steps) // 64))
        self.step = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.ends = [(e // 64, np.uint64(1 << (e % 64))) for e in ends]
        for bit, (step, stay) in enumerate(zip(steps, stays)):
            word, mask = bit // 64, np.uint64(1 << (bit % 64))
            if step is None:
                self.start[word] |= mask
            else:
                self.step[step, word] |= mask
            self.stay[stay, word] |= mask

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text, the position of the first glob that fits all of it, or -1."""
        data = [t.encode() for t in texts]
        lengths = np.array([len(b) for b in data], np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.frombuffer(b"".join(data), np.uint8)
        offsets = (np.cumsum(lengths) - lengths)[order]
        falling = -lengths[order]
        state = np.tile(self.start, (len(data), 1))
        for at in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(falling, -at, side="left"))  # texts longer than ``at``
            byte, old = flat[offsets[:live] + at], state[:live]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (old & self.stay[byte])
        found = np.full(len(data), -1, np.int32)
        for k in range(len(self.ends) - 1, -1, -1):
            word, mask = self.ends[k]
            found[order[(state[:, word] & mask) != 0]] = k
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/?#]*", ""), r"(?s)[?#].*$", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str]], blocked_globs: Sequence[str] = (),
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``site_rules`` lists (``allow`` or ``block``, ``host/path``). A rule fits its host and
    every subdomain when the URL's path starts with the rule's path; the longest fitting
    rule decides. URLs that none fits are blocked if a glob of ``blocked_globs`` fits
    host and path, and allowed otherwise, with a NULL ``rule``. NULL, empty and malformed
    URLs have an empty host and path, so no site rule fits them. Repeated rows each get
    their verdict. Columns of ``pages`` with one of the four names are replaced.
    """
    ranked = sorted(site_rules, key=lambda r: (-len(r[1]), r[1]))
    globs = [g for _, rule in ranked for g in (f"{rule}**", f"*.{rule}**")] + list(blocked_globs)
    named = 2 * len(ranked)

    @F.pandas_udf("int")
    def first_glob(canonical: pd.Series) -> pd.Series:
        return pd.Series(GlobAutomaton(globs).first_match(canonical.tolist()))

    host, path = url_parts(F.col(url))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("_glob") >= named, "block").otherwise("allow")
    for k, (says, text) in enumerate(ranked):
        fits = F.floor(F.col("_glob") / 2) == k
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return (pages.withColumns({"host": host, "path": path})
            .withColumn("_glob", first_glob(F.concat("host", "path")))
            .withColumns({"rule": rule, "verdict": verdict}).drop("_glob"))
