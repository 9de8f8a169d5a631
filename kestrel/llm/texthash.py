"""Word and range hashes of whole texts as NumPy arrays.

A text is a row of bytes; a prefix sum of ``value(byte) * BASE**position`` modulo
2**64 gives the hash of any range in constant time, so words, lines and word
windows are compared without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Bytes that part words: space and the controls from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED = VALUES.copy()
FOLDED[65:91] = VALUES[97:123]  # A-Z count as a-z
#: Bytes that belong to no word if signs don't count: ASCII but letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 1 << 22:
            _POWERS[base] = table
    return table[:n]


class HashedText:
    """Range hashes over one row of bytes; with ``fold`` A-Z equal a-z."""

    def __init__(self, data: bytes, fold: bool = False) -> None:
        self.bytes = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum((FOLDED if fold else VALUES)[self.bytes] * _powers(BASE, len(self.bytes)), out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _powers(INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start])

    def words(self, between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes without white space, or without
        the bytes for which the table ``between`` holds true."""
        space = np.ones(len(self.bytes) + 2, bool)
        space[1:-1] = is_space(self.bytes) if between is None else between[self.bytes]
        edges = np.flatnonzero(space[1:] != space[:-1])
        return edges[::2], edges[1::2]


def text_chunks(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """Keys (first column) and texts (second; null is empty) in runs of about
    ``size`` bytes, one whole text at least, so memory doesn't follow the batch."""
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
        first, total = 0, 0
        lengths = [x or 0 for x in pa.compute.binary_length(texts).to_pylist()]
        for i, n in enumerate(lengths):
            if total and total + n > size:
                yield keys[first:i], [x or b"" for x in texts.slice(first, i - first).to_pylist()]
                first, total = i, 0
            total += n
        if first < len(keys):
            yield keys[first:], [x or b"" for x in texts.slice(first).to_pylist()]


def joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts with a line end between them, and where each begins."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=starts[1:])
    return b"\n".join(texts), starts
