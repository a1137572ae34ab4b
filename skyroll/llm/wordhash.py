"""Words of many whole texts as 64-bit hashes, computed over byte arrays.

Hashes are polynomials modulo 2**64 over random byte (or word) values, followed by a
bijective mixer, so equal words and equal word windows always get equal hashes, on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; keeps the power tables and sums in the processor's cache.
SEGMENT = 1 << 18

#: Rows without an id come after all others.
NO_ID = np.iinfo(np.int64).max


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit, in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(lower: bool = False) -> np.ndarray:
    """A random 64-bit value per byte; with `lower`, A-Z share the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    return values


def separator_table(pattern_bytes: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(pattern_bytes)] = True
    return table


#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = separator_table(b" \t\n\x0b\x0c\r")

_BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=1)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for base in (_BASE, inverse):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


_largest = [SEGMENT]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` (or more) powers of the base, and of its inverse."""
    while _largest[0] < size:
        _largest[0] *= 2
    return _power_tables(_largest[0])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every `width` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    power, inverse = powers(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[:n])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; the starts rise, and spans may overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + SEGMENT, SEGMENT)))
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        begin = starts[lo]
        part = data[begin : ends[lo:hi].max()]
        power, inverse = powers(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=sums[1:])
        at = starts[lo:hi] - begin
        out[lo:hi] = (sums[ends[lo:hi] - begin] - sums[at]) * inverse[at]
    return mix(out)


class Words:
    """The words of some texts: their places in the joined bytes, hashes, and texts."""

    def __init__(self, texts: list[bytes], separators: np.ndarray = WHITE_SPACE, lower: bool = False):
        self.data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = ~separators[self.data]
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.hashes = span_hashes(self.data, self.starts, self.ends, byte_values(lower))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of `width` words within one text."""
        hashes = window_hashes(self.hashes, width)
        owner = self.text_of_word()
        at = np.flatnonzero(owner[: len(hashes)] == owner[width - 1 :]) if len(hashes) else np.empty(0, np.int64)
        return at, hashes[at]


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def ids_of(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy()


def slices(texts: list[bytes], most: int = 2 << 20) -> Iterator[slice]:
    """Runs of texts of at most `most` bytes, or of one longer text."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))
