"""Interest-tag column expressions: normalization and Bloom bit masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_tags(interests: Column) -> Column:
    """Split on '|' and '-', lower-case, delete '%' plus two ASCII digits; no trimming.

    Empty pieces stay as empty tags; NULL interests give an empty list.
    """
    pieces = F.split(interests, r"[|\-]", -1)
    tags = F.transform(pieces, lambda t: F.regexp_replace(F.lower(t), r"%[0-9]{2}", ""))
    return F.coalesce(tags, F.array().cast("array<string>"))


def raw_tags(interests: Column) -> Column:
    """Interests split on '|' only, unchanged; NULL gives an empty list."""
    return F.coalesce(F.split(interests, r"\|", -1), F.array().cast("array<string>"))


def tag_bits(tag: Column) -> Column:
    """Bloom bits of a tag: first four UTF-8 bytes (space padded), big-endian, shifted left by 5."""
    head = F.substring(F.concat(F.encode(tag, "UTF-8"), F.lit(bytearray(b"    "))), 1, 4)
    return F.shiftleft(F.conv(F.hex(head), 16, 10).cast("bigint"), 5)


def signature(tags: Column, combine: str = "or") -> Column:
    """Fold the bits of every tag into one 64-bit mask with OR (default) or XOR."""
    zero = F.lit(0).cast("bigint")
    if combine == "or":
        return F.aggregate(tags, zero, lambda acc, t: acc.bitwiseOR(tag_bits(t)))
    if combine == "xor":
        return F.aggregate(tags, zero, lambda acc, t: acc.bitwiseXOR(tag_bits(t)))
    raise ValueError("combine must be 'or' or 'xor'")
