"""Text column expressions: body extraction, tokenization and topic cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Characters stripped from both ends of an extracted body: the Unicode white space set.
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Month words that start a date mention, matched case-sensitively.
DATE_MONTHS = ("June", "August", "Dec", "january")


def tag_block(raw: str, tag: str = "pre") -> Column:
    """Text between the first ``<tag>`` and the next ``</tag>`` of column ``raw``, trimmed.

    Returns '' when there is no such block. Uses plain string search, not a
    regular expression, so long documents are scanned once.
    """
    o, c = f"<{tag}>", f"</{tag}>"
    start = f"instr(`{raw}`, '{o}')"
    end = f"locate('{c}', `{raw}`, {start} + {len(o)})"
    body = F.expr(f"CASE WHEN {start} > 0 AND {end} > 0 "
                  f"THEN substring(`{raw}`, {start} + {len(o)}, {end} - {start} - {len(o)}) "
                  f"ELSE '' END")
    return F.btrim(body, F.lit(WHITESPACE))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def clean_topic(text: Column) -> Column:
    """Delete the ``#combine(`` wrapper and every `` )`` (case-sensitive, nothing else)."""
    return F.replace(F.replace(text, F.lit("#combine("), F.lit("")), F.lit(" )"), F.lit(""))


def date_mentions(text: Column, months: tuple[str, ...] = DATE_MONTHS) -> Column:
    """All non-overlapping 'Month digits' matches, left to right."""
    pattern = "(?:" + "|".join(months) + ") [0-9]+"
    return F.regexp_extract_all(text, F.lit(pattern), 0)
