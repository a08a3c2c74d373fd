"""Quality rules: clean every line first, then reject documents that lost too much.

All columns are built-in Spark expressions, so a document is judged inside the JVM, in one
pass and without a shuffle. Blanks are space, tab and the line and page breaks of ASCII.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "[ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Wording of page furniture, matched anywhere in a lower-cased line of at most BOILERPLATE_WORDS words.
BOILERPLATE = (r"cookie|javascript|privacy policy|terms of (use|service)|all rights reserved|copyright|licensed under|"
               r"lorem ipsum|click here|read more|sign (in|up)|log ?in|subscribe|newsletter|share (this|on)|powered by")
BOILERPLATE_WORDS = 20
# Navigation: a short line whose items are set apart by one of these marks.
NAVIGATION = r"(\s[|>»›·•/]\s.*){2,}"
NAVIGATION_WORDS = 25
# A line is prose if it closes like a sentence or is at least this many words long.
SENTENCE_END = r"""[.!?…:;。！？]["'”’»)\]]*\s*$"""
LONG_LINE_WORDS = 12
# Marks that shout or stand for nothing: a line may hold two, and one more for every MARK_SPACING characters.
MARKS = "[#*$%&|<>{}!]"
MARK_SPACING = 20
# Share of a document's characters that must be left, blank lines aside.
LEAST_KEPT = 0.5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    return F.filter(F.split(text, BLANK + "+"), lambda w: w != "")


def repeated_window_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words lying in a run of ``window`` words that occurs at least twice in ``tokens``.

    Runs are compared by 64-bit hashes, built by doubling from hashes of single words.
    """
    def pair_up(hashes: Column, gap: int) -> Column:
        return bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + F.lit(gap)))))

    hashes, gap = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while gap < window:
        hashes, gap = pair_up(hashes, gap), 2 * gap
    runs = F.slice(hashes, F.lit(1), F.greatest(F.size(tokens) - F.lit(window - 1), F.lit(0)))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        starts = bind(placed, lambda p: F.sort_array(F.transform(F.filter(p, lambda x, i: (
            (F.get(p, i - F.lit(1))["run"] == x["run"]) & (i > 0)) | F.coalesce(
                F.get(p, i + F.lit(1))["run"] == x["run"], F.lit(False))), lambda x: x["at"])))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + F.lit(1)) - x, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return bind(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .otherwise(covered(h)))


def good_line(line: Column) -> Column:
    """Whether a line with words passes the punctuation, navigation and boilerplate rules."""
    def judged(n_words: Column) -> Column:
        prose = (n_words >= LONG_LINE_WORDS) | F.substring(line, -8, 8).rlike(SENTENCE_END)
        furniture = (((n_words <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE))
                     | ((n_words <= NAVIGATION_WORDS) & line.rlike(NAVIGATION)))
        marks = F.size(F.split(line, MARKS, -1)) - 1
        return prose & ~furniture & (marks <= 2 + F.length(line) / MARK_SPACING)
    most = max(LONG_LINE_WORDS, BOILERPLATE_WORDS, NAVIGATION_WORDS) + 1
    return bind(F.size(F.split(line, BLANK + "+", most)), judged)


def line_verdicts(text: Column) -> Column:
    """Every line with its verdict, which is NULL for lines without a word."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.struct(
        x.alias("line"), F.when(x.rlike(BLANK.replace("[", "[^")), good_line(x)).alias("good")))


def total_length(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + F.length(x["line"]))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and verdicts of the quality rules to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one) and ``n_repeat_words`` (words in repeated eight-word runs) describe the whole text;
    ``base_failed`` marks texts of fewer than 20 words or with over 30% repeated words.
    ``clean_text`` is the text without the lines that fail a rule, and ``kept`` is true if
    the document did not fail and at least half of its characters are left.

    NULL and empty texts have no words, so they fail. Every row is judged by itself: copies
    get equal results. Columns of ``docs`` with one of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    of_words = bind(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    of_lines = bind(line_verdicts(body), lambda v: bind(F.filter(v, lambda x: x["good"].isNotNull()), lambda full: F.struct(
        (F.size(full) - F.size(F.array_distinct(full["line"]))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(v, lambda x: F.coalesce(x["good"], F.lit(True)))["line"], "\n").alias("clean_text"),
        (total_length(F.filter(full, lambda x: x["good"])) >= LEAST_KEPT * total_length(full)).alias("enough"))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (docs.withColumns({"_words": of_words, "_lines": of_lines})
            .withColumns({n: F.col("_words")[n] for n in ("n_words", "word_chars", "n_repeat_words")})
            .withColumns({n: F.col("_lines")[n] for n in ("n_dup_lines", "clean_text")})
            .withColumn("n_symbols", (F.size(F.split(body, SYMBOLS, -1)) - 1).cast("long"))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("_lines")["enough"])
            .drop("_words", "_lines"))
