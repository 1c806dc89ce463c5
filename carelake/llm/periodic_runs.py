"""Find stretches of text that repeat with a fixed period, and keep only their first period.

A generated or broken page often says the same words over and over. Each text is
seen as a sequence of words and gets an enhanced suffix array: its suffixes in
order, the place of each suffix in that order, and the words that neighbours in the
order share. Suffixes with a common beginning of ``p`` words are an interval of
the order. If two of them start ``p`` words apart and then go on differently, they
form a square: ``p`` words said twice. Of the two parts into which such an interval
falls, only the smaller one is searched for squares, by looking up where the suffix
``p`` words further and ``p`` words earlier stands. Rotating a square to the left as
far as the text allows gives the whole run.

All texts of a slice are worked on together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import add_text_columns
from carelake.llm.words import SPACED, Words

#: Suffixes looked up at once.
BLOCK = 1 << 20
COLUMNS = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"


class SuffixArray:
    """Suffixes of a sequence of integers, in order.

    ``order`` lists the suffixes, ``place`` is its inverse, and ``shared[k]`` is the
    length of the common beginning of the suffixes ``order[k - 1]`` and ``order[k]``.
    """

    def __init__(self, codes: np.ndarray):
        count = len(codes)
        self.levels = [self._ranked(np.zeros(count, np.int64), codes, np.arange(count))]
        # Level k tells apart stretches of 2**k elements; each is made from the one before.
        while len(unsure := self._repeated(self.levels[-1])):
            rank = self.levels[-1]
            after = unsure + (1 << (len(self.levels) - 1))
            following = np.where(after < count, rank[np.minimum(after, count - 1)], -1)
            self.levels.append(self._ranked(rank, following, unsure))
        self.place = self.levels[-1]
        self.order = np.empty(count, np.int64)
        self.order[self.place] = np.arange(count)
        self.shared = np.zeros(count, np.int64)
        self.shared[1:] = self.common(self.order[:-1], self.order[1:])

    @staticmethod
    def _repeated(rank: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1) if len(rank) else rank

    @staticmethod
    def _ranked(rank: np.ndarray, following: np.ndarray, unsure: np.ndarray) -> np.ndarray:
        """Ranks refined by what follows; a rank is the number of suffixes before its group."""
        order = np.lexsort((following, rank[unsure]))
        group, following = rank[unsure][order], following[order]
        new_group = np.concatenate([[True], group[1:] != group[:-1]])[: len(group)]
        new_part = new_group | np.concatenate([[True], following[1:] != following[:-1]])[: len(group)]
        at = np.arange(len(group))
        refined = rank.copy()
        refined[unsure[order]] = group + np.maximum.accumulate(at * new_part) - np.maximum.accumulate(at * new_group)
        return refined

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes ``a`` and ``b``, which differ."""
        length, active = np.zeros(len(a), np.int64), np.flatnonzero(self.levels[0][a] == self.levels[0][b])
        end = len(self.place)
        for level in range(len(self.levels) - 1, -1, -1):
            x, y = a[active] + length[active], b[active] + length[active]
            inside = np.maximum(x, y) < end
            rank = self.levels[level]
            same = inside & (rank[np.minimum(x, end - 1)] == rank[np.minimum(y, end - 1)])
            length[active[same]] += 1 << level
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements before ``a`` and before ``b`` are the same."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            x, y = a - length - (1 << level), b - length - (1 << level)
            rank = self.levels[level]
            same = (np.minimum(x, y) >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)])
            length[same] += 1 << level
        return length

    def intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places ``k`` with ``shared[k] > 0``; the suffixes from ``low`` to ``high`` share as much and ``k`` parts them."""
        k = np.flatnonzero(self.shared)
        shared = np.append(self.shared, -1)
        low, high = np.arange(-1, len(shared) - 1), np.arange(1, len(shared) + 1)
        low[0] = 0
        # Every entry jumps over what its target has jumped over already.
        for at, wrong in ((low, lambda x, d: shared[x] >= d), (high, lambda x, d: shared[x] > d)):
            open_ = k[wrong(at[k], shared[k])]
            while len(open_):
                at[open_] = at[at[open_]]
                open_ = open_[wrong(at[open_], shared[open_])]
        return k, low[k], high[k] - 1


def squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that can't be rotated to the right."""
    k, low, high = suffixes.intervals()
    left = k - low <= high - k + 1
    begin, size = np.where(left, low, k), np.where(left, k - low, high - k + 1)
    other_low, other_high = np.where(left, k, low), np.where(left, high, k - 1)
    starts, periods, end = [], [], len(suffixes.place)
    total = np.cumsum(size)
    first = 0
    while first < len(k):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + BLOCK, "right")))
        sizes = size[first:last]
        node = np.repeat(np.arange(first, last), sizes)
        within = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        suffix, period = suffixes.order[begin[node] + within], suffixes.shared[k[node]]
        for other in (suffix + period, suffix - period):
            inside = (other >= 0) & (other < end)
            place = suffixes.place[np.clip(other, 0, end - 1)]
            found = inside & (place >= other_low[node]) & (place <= other_high[node])
            starts.append(np.minimum(suffix, other)[found])
            periods.append(period[found])
        first = last
    return np.concatenate([*starts, k[:0]]), np.concatenate([*periods, k[:0]])


def runs(codes: np.ndarray, min_length: int, min_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all maximal runs, in order of start and period."""
    if not len(codes):
        return codes, codes, codes
    suffixes = SuffixArray(codes)
    start, period = squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.common_before(start, start + period)
    long = end - start >= np.maximum(min_length, min_exponent * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run with period p is also found with its multiples.
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _collapsed(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    before = np.concatenate([[0], np.cumsum(kept)])[words.first]
    chosen = np.flatnonzero(kept)
    # A word takes its bytes and the white space after it, which only the last kept word of a text goes without.
    lone = np.zeros(len(chosen), bool)
    lone[before[1:][np.diff(before) > 0] - 1] = True
    data = np.append(words.data, np.uint8(0))
    data[words.end[chosen[~lone]]] = ord(" ")
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[chosen]] = 1
    np.add.at(change, words.end[chosen] + ~lone, -1)
    taken = np.cumsum(change, dtype=np.int8)[:-1].view(bool)
    sizes = words.end[chosen] - words.start[chosen] + ~lone
    offsets = np.concatenate([[0], np.cumsum(sizes)])[before]
    return pa.LargeStringArray.from_buffers(len(before) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken].tobytes()))


def _finder(text_column: str, min_length: int, min_exponent: int) -> Callable[[], Callable]:
    def work(part: pa.RecordBatch) -> Iterator[pa.Array]:
        words = Words(part.column(text_column), SPACED)
        text = np.repeat(np.arange(part.num_rows), words.counts)
        # Equal words get equal codes only within a text, so nothing repeats across texts.
        hashes = words.hashes()
        order = np.lexsort((hashes, text))
        new = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        codes = np.empty(len(words), np.int64)
        codes[order] = np.concatenate([[0], np.cumsum(new)])[: len(words)]
        start, length, period = runs(codes, min_length, min_exponent)

        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        collapsed = _collapsed(words, np.cumsum(change)[:-1] == 0)
        first = np.searchsorted(start, words.first).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(start - words.first[text[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        return [pa.array(words.counts), pa.ListArray.from_arrays(pa.array(first), found), collapsed.cast(pa.string())]

    return lambda: work


def find_runs(docs: DataFrame, text_column: str = "text", min_length: int = 6, min_exponent: int = 4, keep_text: bool = True) -> DataFrame:
    """Find the stretches of each text that repeat a few words many times.

    A run is a stretch of words (separated by ASCII white space) in which words
    ``period`` apart are equal and that no neighbouring word continues. It has
    ``min_length`` words and ``min_exponent`` (2 or more) periods at least; ``period`` is its smallest.
    Adds ``n_words``, ``runs`` (ordered by start, then period; words count from 0) and
    ``collapsed_text``: the words joined by single spaces, without those that a run
    repeats. Null and empty texts have no words, no runs and an empty collapsed
    text. Rows are independent of each other, so repeated rows give
    repeated results. Input columns named like a new one are replaced.
    """
    return add_text_columns(docs, text_column, COLUMNS, _finder(text_column, min_length, min_exponent), keep_text)


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the first one counts, then the one with the smaller
    period; ``exponent_milli`` is how often it repeats, in thousandths.
    """
    found = find_runs(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), keep_text=False)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n"))), "")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"), F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"), "n_words")
