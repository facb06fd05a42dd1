"""Vectorised word splitting and hashing of whole Arrow text batches.

The text buffer of an Arrow string column is read in place as bytes, so no
Python string is made per word.  Work proceeds in slices of about
``SLICE_BYTES`` (one longer text is a slice of its own), which bounds memory.
Word hashes are 64-bit polynomial hashes of the lower-cased word's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_RNG = np.random.default_rng(20240229)
#: A random 64-bit value for each byte.
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_STEP = 0xD6E8FEB86659FD93

#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end at ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True


class Words(NamedTuple):
    """Words of consecutive texts: row of the first text, first word of each text, and word data."""

    first_row: int
    splits: np.ndarray  # one longer than the number of texts
    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte offsets into ``data``
    ends: np.ndarray
    data: np.ndarray  # bytes of the slice, lower-cased on demand
    offsets: np.ndarray  # byte offset of each text in ``data``
    running: np.ndarray  # running polynomial sum, from which any span's hash follows

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end; equal bytes hash alike."""
        return mix((self.running[ends] - self.running[starts]) * _powers(_BASE_INVERSE, len(self.running))[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> _U(32))) * _U(_WORD_STEP)
    h = (h ^ (h >> _U(32))) * _U(_WORD_STEP)
    return h ^ (h >> _U(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=_U)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of slices of the column; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Iterator[Words]:
    """Words of every text as runs of ``word_bytes``; A-Z are lower-cased unless ``lower`` is false."""
    for row, data, offsets in text_bytes(texts):
        data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        at_start = inside[1:-1] & ~inside[:-2]
        at_end = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        at_start[edges] = inside[1:-1][edges]
        at_end[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(at_start), np.flatnonzero(at_end) + 1
        total = np.zeros(len(data) + 1, dtype=_U)
        np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=total[1:])
        words = Words(row, np.searchsorted(starts, offsets), starts, starts, ends, data, offsets, total)
        yield words._replace(hashes=words.span_hashes(starts, ends))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; runs may cross texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=_U)
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= _U(_WORD_STEP)
        out += hashes[i:i + n]
    return mix(out)
