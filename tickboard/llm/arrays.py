"""Words, n-grams and sliding minima of whole Arrow text batches, as numpy arrays.

Every function works on all texts of a batch at once. Words and windows never cross from one
text into the next. Hashes are 64-bit sums over a fixed random table, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that end a word where words are runs of anything but ASCII white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def word_table(separators: bytes) -> np.ndarray:
    """A lookup table that is True for each byte that may stand in a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


@dataclass
class Texts:
    """The UTF-8 bytes of several texts end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Words:
    """Word i is data[starts[i]:ends[i]]; text t holds words bounds[t] to bounds[t + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about `size` bytes of text, so memory stays bounded."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the multiplier and of its inverse, grown as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(2 * len(self.up), n)
            self.up, self.down = (
                np.cumprod(np.append(np.uint64(1), np.full(size - 1, factor, np.uint64)), dtype=np.uint64)
                for factor in (int(_MULTIPLIER), pow(int(_MULTIPLIER), -1, 2**64))
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def lower_ascii(texts: Texts) -> Texts:
    """The same texts with A-Z as a-z."""
    upper = (texts.data >= 0x41) & (texts.data <= 0x5A)
    return Texts(texts.data + upper.astype(np.uint8) * np.uint8(0x20), texts.bounds)


def words_of(texts: Texts, table: np.ndarray) -> Words:
    """Finds and hashes the words of every text."""
    data, bounds = texts.data, texts.bounds
    inside = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = bounds[1:][bounds[1:] > 0] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if len(starts) == 0:
        return Words(starts, ends, np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64))
    lengths = ends - starts
    where = np.flatnonzero(inside)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(where)) - np.repeat(firsts, lengths)
    values = _BYTE_VALUES[data[where]] * _POWERS.get(int(lengths.max()))[0][place]
    hashes = mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))
    return Words(starts, ends, np.searchsorted(starts, bounds), hashes)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which `range_hash` gets the hash of any range of values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.get(len(values))[0], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _POWERS.get(len(sums))[1][start])


def runs_hash(values: np.ndarray, k: int, mixed: bool = True) -> np.ndarray:
    """The hash of each k consecutive values; shorter than `values` by k - 1."""
    n = max(len(values) - k + 1, 0)
    sums = prefix_sums(values)
    out = (sums[k:] - sums[:n]) * _POWERS.get(n)[1] if n else np.zeros(0, np.uint64)
    return mix(out) if mixed else out


def sliding_min(values: np.ndarray, w: int) -> np.ndarray:
    """The least of each w consecutive values."""
    n, size = len(values) - w + 1, 1
    if n <= 0:
        return values[:0]
    while size * 2 <= w:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[w - size : w - size + n])


def whole_windows(bounds: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of the n windows of k items lie within one text; `bounds` are the texts' item bounds."""
    crossing = np.zeros(n + 1, dtype=np.int64)
    inner = bounds[1:-1]
    np.add.at(crossing, np.clip(inner - k + 1, 0, n), 1)
    np.add.at(crossing, np.clip(inner, 0, n), -1)
    return np.cumsum(crossing[:n]) == 0
