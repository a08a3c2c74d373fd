"""Decoding of binary netpbm greyscale images (PGM, magic number P5) held in a binary column."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_pgm(content: bytes) -> np.ndarray:
    """Pixels of one binary PGM image, row by row, scaled to [0, 1] by the image's maximum value."""
    fields, pos = [], 0
    while len(fields) < 4:
        while content[pos:pos + 1].isspace():
            pos += 1
        if content[pos:pos + 1] == b"#":
            pos = content.index(b"\n", pos) + 1
            continue
        end = pos
        while end < len(content) and not content[end:end + 1].isspace():
            end += 1
        fields.append(content[pos:end])
        pos = end
    if fields[0] != b"P5" or len(content) < pos + 1:
        raise ValueError("not a binary PGM image")
    width, height, maxval = (int(f) for f in fields[1:])
    dtype = np.uint8 if maxval < 256 else np.dtype(">u2")
    pixels = np.frombuffer(content, dtype=dtype, count=width * height, offset=pos + 1)
    return pixels.astype(np.float32) / np.float32(maxval)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def pgm_pixels(content: pd.Series) -> pd.Series:
    """Arrow-batched decoding of a binary column of PGM files to flat pixel arrays; NULL if not a PGM."""
    def one(b):
        try:
            return decode_pgm(bytes(b))
        except (ValueError, IndexError):
            return None
    return content.map(one)
