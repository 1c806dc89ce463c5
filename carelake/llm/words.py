"""Words of many texts at once, on the bytes of an Arrow string column.

The text operators share this helper inside their tasks. It finds the words of
a whole batch with array operations, so that no Python code runs per word, and
gives every word a 64-bit hash. Two different words get the same hash with a
chance of about 2**-60; operators whose result must not depend on that compare
the bytes as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays of a slice take about 30 times as much.
SLICE_BYTES = 2 << 20
#: Bytes hashed at once, few enough for the processor's cache.
_BLOCK = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15


def _class(excluded: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words separated by ASCII white space: ``[^\x20\x09-\x0D]+``.
SPACED = _class(" \t\n\v\f\r")
#: Words of ASCII letters, digits and all non-ASCII characters: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``
#: of lower-cased text. Upper-case letters belong to words, as texts are lower-cased first.
LETTERS = _class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets where its texts begin; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(np.asarray(lengths, dtype=np.int64))
    begin = 0
    while begin < batch.num_rows:
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences between 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    up, down = np.full(length, _FACTOR, np.uint64), np.full(length, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _letters(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    return values[_LOWER] if lower else values


class Words:
    """The words of a string column.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, kind: np.ndarray, lower: bool = False):
        self.data, self.offsets = utf8(column)
        self.lower = lower
        inside = kind[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def word(self, i: int) -> bytes:
        """The bytes of word ``i``, lower-cased if the words are."""
        word = self.data[self.start[i] : self.end[i]]
        return (_LOWER[word] if self.lower else word).tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out, value, begin = np.empty(len(self), np.uint64), _letters(self.lower), 0
        while begin < len(self):
            at = self.start[begin]
            end = max(begin + 1, int(np.searchsorted(self.end, at + _BLOCK, "right")))
            length = int(self.end[end - 1] - at)
            up, down = _powers(1 << max(length, _BLOCK).bit_length())
            total = np.zeros(length + 1, np.uint64)
            np.cumsum(value[self.data[at : at + length]] * up[:length], out=total[1:])
            start = self.start[begin:end] - at
            out[begin:end] = (total[self.end[begin:end] - at] - total[start]) * down[start]
            begin = end
        return mix(out)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows inside texts, and the word each begins at."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    combined = hashes[:count].copy()
    for i in range(1, size):
        combined *= np.uint64(_FACTOR)
        combined += hashes[i : i + count]
    whole = np.ones(count, bool)
    for edge in range(1, size):
        cut = first[1:-1] - edge
        whole[cut[(cut >= 0) & (cut < count)]] = False
    begin = np.flatnonzero(whole)
    return mix(combined[begin]), begin
