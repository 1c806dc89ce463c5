"""Find benchmark items inside training documents and take them out.

All items go into one generalised suffix automaton over their words. A document
streams through it word by word; the automaton always knows the longest stretch
of item text that ends at the current word. Word pairs that no item contains
reset it, so stretches of a document without such pairs are the only ones read
word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.tables import add_text_columns, corpus_table, stored
from carelake.llm.words import LETTERS, Words, windows

#: Item words in one automaton (about 100 MB); more items take further passes.
AUTOMATON_WORDS = 200_000
COLUMNS = "n_words bigint, n_hit bigint, longest_match bigint, items array<string>, hit_words array<bigint>, clean_text string"


class ItemAutomaton:
    """Every stretch of words of several items, and which items it occurs in.

    A *window* is ``window`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, words) for name, words in items if words]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._add(last, word)
        # Windows end in the state that holds stretches of just their length.
        self.items: dict[int, set] = {}
        self.short: dict[int, set] = {}
        for name, words in texts:
            state, whole = 0, len(words) < window
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self._holder(state, window), set()).add(name)
            if whole:
                self.short.setdefault(self._holder(state, len(words)), set()).add((len(words), name))
        self.shortest = min([window, *(len(words) for _, words in texts)])

    def _holder(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state for the longest stretch of ``parent`` and ``word``, made if it has none of its own."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        own = self._new(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = own
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = own
            parent = self.link[parent]
        return own

    def _add(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, parent = self._new(self.length[last] + 1, 0, {}), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = state
            parent = self.link[parent]
        if parent >= 0:
            self.link[state] = self._split(parent, word)
        return state

    def matches(self, words: Iterator[bytes]) -> Iterator[tuple[int, int, set]]:
        """For every word that ends a window: its place, the words matched up to it, the items."""
        state, length = 0, 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            covered, names = (length, self.items[self._holder(state, self.window)]) if length >= self.window else (0, set())
            holder = state
            while self.short and holder > 0:
                ended = [x for x in self.short.get(holder, ()) if x[0] <= length]
                if ended:
                    covered, names = max(covered, *(n for n, _ in ended)), names | {name for _, name in ended}
                holder = self.link[holder]
            if covered:
                yield at, covered, names


def _words_of(text: str | None) -> list[bytes]:
    words = Words(pa.array([text], pa.string()), LETTERS, lower=True)
    return [words.word(i) for i in range(len(words))]


def _item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items with their words, in blocks small enough for one automaton."""
    block, size = [], 0
    for name, text in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        words = _words_of(text)
        if block and size + len(words) > AUTOMATON_WORDS:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def _matcher(text_column: str, block, window: int) -> Callable[[], Callable]:
    """The work of a task: build the automaton of the block, then match texts.

    The column ``_before`` has what passes with other items have found.
    """

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        items = block.value
        automaton = ItemAutomaton(items, window)
        step = min(automaton.shortest, 2)
        every = Words(pa.array([b" ".join(words).decode() for _, words in items], pa.string()), LETTERS, lower=True)
        known = windows(every.hashes(), every.first, step)[0]
        bits = np.uint64(64 - max(20, len(known).bit_length() + 7))
        table = np.zeros(1 << (64 - int(bits)), bool)
        table[(known >> bits).astype(np.int64)] = True

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            texts = part.column(text_column)
            words = Words(texts, LETTERS, lower=True)
            found, begin = windows(words.hashes(), words.first, step)
            at = begin[table[(found >> bits).astype(np.int64)]]
            cuts = np.flatnonzero((np.diff(at) > 1) | np.isin(at[1:], words.first)) + 1
            starts, ends = np.append(at[:1], at[cuts]), np.append(at[cuts - 1], at[-1:]) + step
            long = ends - starts >= automaton.shortest
            hit, names, longest = np.zeros(len(words), bool), {}, np.zeros(len(texts), np.int64)
            before = part.column("_before").to_pylist() if "_before" in part.schema.names else []
            for text, row in enumerate(before):
                if row["hit_words"]:
                    hit[words.first[text] + np.array(row["hit_words"])] = True
                    names[text], longest[text] = set(row["items"]), row["longest_match"]
            for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
                text = int(np.searchsorted(words.first, start, "right")) - 1
                for place, covered, items_here in automaton.matches(words.word(i) for i in range(start, end)):
                    hit[start + place + 1 - covered : start + place + 1] = True
                    names.setdefault(text, set()).update(items_here)
                    longest[text] = max(longest[text], covered)
            totals = np.concatenate([[0], np.cumsum(hit)])[words.first]
            clean = [_without(words, hit, i) if i in names else None for i in range(len(texts))]
            listed = [sorted(x for x in names.get(i, ()) if x is not None) for i in range(len(texts))]
            places = [np.flatnonzero(hit[words.first[i] : words.first[i + 1]]) if i in names else [] for i in range(len(texts))]
            return [
                pa.array(words.counts), pa.array(np.diff(totals)), pa.array(longest), pa.array(listed, pa.list_(pa.string())),
                pa.array(places, pa.list_(pa.int64())), pa.array(clean, pa.string()),
            ]

        return work

    return prepare


def _without(words: Words, hit: np.ndarray, text: int) -> str:
    """A text without its hit words and what stands between them."""
    first, last = words.first[text], words.first[text + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:last].view(np.int8), [0]]))) + first
    at, parts = words.offsets[text], []
    for start, end in edges.reshape(-1, 2):
        parts.append(words.data[at : words.start[start]].tobytes())
        at = words.end[end - 1]
    return b"".join([*parts, words.data[at : words.offsets[text + 1]].tobytes()]).decode()


def find_items(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, keep_text: bool = True,
) -> DataFrame:
    """Mark the words of each document that stand in ``window`` consecutive words of an item.

    Adds ``n_words``, ``n_hit`` (marked words), ``longest_match`` (words),
    ``items`` (ids of the items found, sorted as strings), ``hit_words`` (places of
    the marked words) and ``clean_text`` (the text without them; null if none is
    marked). Words are runs of ASCII
    letters, digits and non-ASCII characters, compared without ASCII case. An item
    of fewer words counts if it occurs whole; one without words never does. Null
    texts have no words. An item without id is found but not listed. Input columns
    named like a new one are replaced.
    """
    context = docs.sparkSession.sparkContext
    blocks = _item_blocks(items, item_id, item_text)
    block, found = next(blocks), docs.drop("_before")
    while block is not None:
        following = next(blocks, None)
        work = _matcher(text_column, context.broadcast(block), window)
        found = add_text_columns(found, text_column, COLUMNS, work, keep_text or following is not None)
        if following is not None:
            before = F.struct("longest_match", "items", "hit_words").alias("_before")
            kept = [c for c in found.columns if c not in ("_before", *T.StructType.fromDDL(COLUMNS).names)]
            found = stored(found.select(*kept, before), "decontamination")
        block = following
    return found.drop("_before")


def remove_items(docs: DataFrame, items: DataFrame, most_covered: float = 0.0, window: int = 10) -> DataFrame:
    """Take benchmark text out of documents, keeping their columns.

    A document of which more than the share ``most_covered`` is benchmark text is
    dropped; from others only the matching spans are removed.
    """
    plain = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    text = f"_{docs.columns.index('text')}"
    found = find_items(plain, items, text, window=window).where(F.col("n_hit") <= most_covered * F.col("n_words"))
    return found.withColumn(text, F.coalesce("clean_text", text)).select(plain.columns).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    found = find_items(corpus_table(spark, root, "documents").select("doc_id", "text"), corpus_table(spark, root, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match")
