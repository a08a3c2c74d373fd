"""Image folder reading, PGM decoding and frozen-network features against numpy."""

import numpy as np

from quarry.functions.images import decode_pgm
from quarry.operators import features


def _pgm(pixels: np.ndarray, comment: bool = False) -> bytes:
    h, w = pixels.shape
    head = "P5\n# made up for the test\n" if comment else "P5\n"
    return f"{head}{w} {h}\n255\n".encode("ascii") + pixels.astype(np.uint8).tobytes()


def test_decode_pgm_reads_header_comments_and_scales():
    px = np.array([[0, 255, 10], [20, 30, 128]])
    assert np.allclose(decode_pgm(_pgm(px, comment=True)), px.ravel() / 255.0)
    # A pixel byte that looks like whitespace right after the header stays a pixel.
    px = np.array([[10, 32, 9]])
    assert np.allclose(decode_pgm(_pgm(px)), px.ravel() / 255.0)
