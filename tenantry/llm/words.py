"""Words of Arrow text columns as numpy arrays, without a Python string per word.

A column's UTF-8 bytes are cut into runs by byte class, and every run gets a
64-bit hash. All work is done per slice of whole rows, so memory follows the
slice, or the longest single text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
#: A fixed random 64-bit value for each byte, so that hashes do not depend on byte arithmetic.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(texts: pa.Array, step: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row borders in them) for runs of whole rows; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + step, "right")) - 1)
        yield first, last, data[borders[first] : borders[last]], borders[first : last + 1] - borders[first]
        first = last


def byte_classes(separators: bytes, symbols: bytes = b"") -> np.ndarray:
    """Class of each byte: 0 separates words, 2 forms runs of symbols, 1 (all others) forms words."""
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    classes[list(symbols)] = 2
    return classes


#: Space and the five ASCII control characters from tab to carriage return.
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Lower case for A-Z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def split(data: np.ndarray, borders: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every longest run of one class within a row."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[borders] = True
    inside = kind != 0
    start = np.flatnonzero(change[:-1] & inside)
    end = np.flatnonzero(change[1:] & inside) + 1
    return start, end, np.searchsorted(borders, start, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, pow(_ODD, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range: a polynomial over the bytes, read off one running sum."""
    up, down = _powers(1 << max(20, (len(data) - 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])
