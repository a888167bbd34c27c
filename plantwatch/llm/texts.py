"""Words and rolling hashes of Arrow text columns.

Everything here works on the bytes of many texts at once with NumPy, inside
the tasks that Spark hands out; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_LONG_WORD = 256


def pieces(table, column: str = "text", max_bytes: int = PIECE_BYTES,
           max_rows: int = 1 << 31) -> Iterator:
    """Consecutive slices whose texts hold about ``max_bytes`` together (one text at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(table[column]), 0))
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        taken = ends[start - 1] if start else 0
        end = min(start + max_rows, max(start + 1, int(np.searchsorted(ends, taken + max_bytes, "right"))))
        yield table.slice(start, end - start)
        start = end


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts in them; a null text is empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = pc.fill_null(array.cast(pa.large_string()), "")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    body = array.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES):
    """Start and end of every word, and the number of the first word of each text.

    Words are runs of bytes outside ``gaps``; they end with their text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inner = edge[1:-1]
    begins, ends = ~gap, ~gap
    begins[1:] &= gap[:-1] | inner
    ends[:-1] &= gap[1:] | inner
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(x: int) -> np.ndarray:
        out = np.full(size, np.uint64(x))
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(base), table(pow(base, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Rabin-Karp hashes, modulo 2**64, of any span of a sequence of numbers.

    Whatever the base, certain spans of 1,024 or more letters have equal hashes;
    ``word_names`` is safe for words of any length.
    """

    def __init__(self, values: np.ndarray, base: int = BASE):
        size = max(PIECE_BYTES, 1 << int(len(values)).bit_length())
        power, self.inverse = _powers(base, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """A 64-bit name for each word: its rolling hash, or a keyed digest of a long one."""
    names, stops, at = np.empty(len(starts), np.uint64), np.minimum(ends, starts + _LONG_WORD), 0
    while at < len(starts):  # a stretch at a time, as the hashes of all places take far more room than the text
        a = starts[at]
        end = max(at + 1, int(np.searchsorted(stops, a + PIECE_BYTES, "right")))
        names[at:end] = Rolling(data[a : stops[end - 1]], base).spans(starts[at:end] - a, stops[at:end] - a)
        at = end
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        digest = blake2b(data[starts[i] : ends[i]], digest_size=8, key=base.to_bytes(8, "little"))
        names[i] = int.from_bytes(digest.digest(), "little")
    return names


def windows(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``width`` items that stays in one text, and its text.

    ``first`` holds the number of the first item of each text, then their count.
    """
    counts = np.maximum(np.diff(first) - (width - 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - before[text] + first[:-1][text], text


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Flags of the items that lie in a window of ``width`` items at one of the distinct ``starts``."""
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0
