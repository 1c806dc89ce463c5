"""Rank documents for many queries by the words they share, exactly.

A document's score for a query is an inner product: the rarity of each query term
times how much the document is about it. Each task turns its documents into
sparse vectors over the terms of the queries and puts them into *ball trees*. A ball has the mean
of its vectors and the distance of the farthest one, which together bound the score
of every document inside. A query opens the ball with the highest bound first and
stops when no bound reaches the last of its best documents so far. Bounds are
floating-point numbers rounded up; the scores themselves are computed in integers.

A task returns its best documents per query, and Spark ranks those of all tasks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import corpus_table
from carelake.llm.words import LETTERS, Words, slices

#: Query words that one pass over the documents looks for; more take further passes.
QUERY_WORDS = 1 << 20
#: Terms of the documents in one tree (about 100 MB with the tree), and documents in a ball that is not divided.
TREE_TERMS, LEAF_DOCUMENTS = 1 << 20, 64
#: Stands for a missing document id inside tasks; the greatest integer ranks last.
NO_ID = 2**63 - 1


@dataclass
class Queries:
    """A block of queries: their ids and, for query ``i``, terms ``first[i]`` to ``first[i + 1]`` with how often it says them."""

    ids: list
    vocabulary: np.ndarray
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        words = Words(pa.array(texts, pa.large_string()), LETTERS, lower=True)
        vocabulary, term = np.unique(words.hashes(), return_inverse=True)
        query = np.repeat(np.arange(len(ids)), words.counts)
        pairs, times = np.unique(query * len(vocabulary) + term, return_counts=True)
        query, term = np.divmod(pairs, max(1, len(vocabulary)))
        return cls(ids, vocabulary, np.searchsorted(query, np.arange(len(ids) + 1)), term, times)


class Vectors:
    """Of every text in a column, the number of its words, and those the vocabulary has with how often they occur."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        words = Words(texts, LETTERS, lower=True)
        self.words = words.counts.astype(np.int64)
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        pairs, self.times = np.unique(np.repeat(np.arange(len(texts)), self.words)[known] * len(vocabulary) + place[known], return_counts=True)
        self.text, self.term = np.divmod(pairs, len(vocabulary))


class BallTree:
    """Sparse vectors in nested balls.

    Vector ``i`` has ``sizes[i]`` (not 0) of the entries ``term`` and ``value``. ``scale`` stretches
    the space so that rare terms count more; queries are divided by it.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, value: np.ndarray, scale: np.ndarray):
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, ...]] = {}
        self.radius: list[float] = []
        self.norm: list[float] = []
        self.scale, self.centres = scale, []
        self._add(ids, sizes, term, value)
        node = np.repeat(np.arange(len(self.centres)), [len(t) for t, _ in self.centres])
        terms, mass = (np.concatenate(x) for x in zip(*self.centres, strict=True))
        order = np.argsort(terms, kind="stable")
        # Centres by term: entries first[t] to first[t + 1] say in which balls term t occurs, and how much.
        self.node, self.mass, self.first = node[order], mass[order], np.searchsorted(terms[order], np.arange(len(scale) + 1))
        self.radius, self.norm = np.array(self.radius), np.array(self.norm)
        del self.centres

    def _add(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, value: np.ndarray) -> int:
        node, begin = len(self.children), np.cumsum(sizes) - sizes
        at = value * self.scale[term]
        squares = np.add.reduceat(at * at, begin)

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distances of all vectors from a point, rounded up."""
            norm = float(point @ point)
            return np.maximum(squares - 2 * np.add.reduceat(at * point[term], begin) + norm, 0) + 1e-9 * (squares + norm)

        centre = np.bincount(term, at, len(self.scale)) / len(ids)
        away, used = distances(centre), np.flatnonzero(centre)
        self.children.append(None)
        self.centres.append((used, centre[used]))
        self.radius.append(math.sqrt(away.max()))
        self.norm.append(math.sqrt(float(centre @ centre)))
        if len(ids) <= LEAF_DOCUMENTS:
            self.leaves[node] = ids, begin, term, value
            return node

        def vector(i: int) -> np.ndarray:
            return np.bincount(term[begin[i] : begin[i] + sizes[i]], at[begin[i] : begin[i] + sizes[i]], len(self.scale))

        # Two vectors far from each other; each half has those nearer to one of them.
        one = distances(vector(int(away.argmax())))
        other = distances(vector(int(one.argmax())))
        near = np.zeros(len(ids), bool)
        near[np.argpartition(one - other, len(ids) // 2)[: len(ids) // 2]] = True
        entries = np.repeat(near, sizes)
        self.children[node] = (
            self._add(ids[near], sizes[near], term[entries], value[entries]), self._add(ids[~near], sizes[~near], term[~entries], value[~entries]))
        return node

    def bounds(self, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """For every ball, a number that no inner product of a vector inside with the query exceeds."""
        query = value / self.scale[term]
        sizes = self.first[term + 1] - self.first[term]
        entry = np.arange(sizes.sum()) + np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes)
        centre = np.bincount(self.node[entry], self.mass[entry] * np.repeat(query, sizes), len(self.radius))
        length = math.sqrt(float(query @ query))
        return centre + length * self.radius + 1e-9 * length * (self.norm + self.radius) + 1

    def search(self, term: np.ndarray, value: np.ndarray, query: np.ndarray, best: list[tuple[int, int]], most: int) -> None:
        """Put the documents with the highest inner products above 0 into the heap ``best``, ``most`` at most.

        ``query`` has the same values as ``value``, at the places ``term`` of an array over all terms.
        """
        bounds = self.bounds(term, value)
        open_ = [(-bounds[0], 0)]
        while open_:
            bound, node = heapq.heappop(open_)
            least = best[0][0] if len(best) == most else 1
            if -bound < least:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_, (-bounds[child], child))
                continue
            ids, begin, terms, values = self.leaves[node]
            scores = np.add.reduceat(values * query[terms], begin)
            good = np.flatnonzero(scores >= least)
            for entry in zip(scores[good].tolist(), (-ids[good]).tolist(), strict=True):
                if len(best) < most:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, their words, and in how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                vectors = Vectors(part.column("text"), vocabulary)
                documents[:-2] += np.bincount(vectors.term, minlength=len(vocabulary))
                documents[-2:] += np.count_nonzero(vectors.words), vectors.words.sum()
        used = np.flatnonzero(documents)
        yield pa.record_batch({"term": pa.array(used), "documents": pa.array(documents[used])})

    counted = docs.select("text").mapInArrow(count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents"))
    documents = np.zeros(len(vocabulary) + 2, np.int64)
    for term, number in counted.collect():  # as many rows as the vocabulary has terms, which QUERY_WORDS bounds
        documents[term] = number
    return int(documents[-2]), int(documents[-1]), documents[:-2]


def _best_of_tasks(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The best documents of every task for each query of a block: ``(query, item_id, doc_id, score)``."""
    vocabulary = queries.vocabulary
    documents, words, holding = _statistics(docs, vocabulary)
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    scale = np.sqrt(np.maximum(rarity, 1))
    shared = docs.sparkSession.sparkContext.broadcast((queries, rarity, scale))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity, scale = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        values = queries.times * rarity[queries.term]
        query = np.zeros(len(rarity), np.int64)
        held: list[tuple[np.ndarray, ...]] = []

        def look_up() -> None:
            if not held:
                return
            tree = BallTree(*(np.concatenate(x) for x in zip(*held, strict=True)), scale)
            held.clear()
            for i, found in enumerate(best):
                part = slice(queries.first[i], queries.first[i + 1])
                query[queries.term[part]] = values[part]
                tree.search(queries.term[part], values[part], query, found, most)
                query[queries.term[part]] = 0

        size = 0
        for batch in batches:
            for part in slices(batch, "text"):
                vectors = Vectors(part.column("text"), queries.vocabulary)
                if not len(vectors.text):
                    continue
                length = 75 + 25 * vectors.words * documents // words
                value = 1_000_000_000 * vectors.times // (1000 * vectors.times + 12 * length[vectors.text])
                rows, sizes = np.unique(vectors.text, return_counts=True)
                held.append((np.asarray(pc.fill_null(part.column("doc_id"), NO_ID))[rows], sizes, vectors.term, value))
                size += len(value)
                if size >= TREE_TERMS:
                    look_up()
                    size = 0
        look_up()
        number = np.repeat(np.arange(len(best)), [len(found) for found in best])
        entries = np.array([entry for found in best for entry in found], np.int64).reshape(-1, 2)
        names = pa.array(queries.ids, pa.string()).take(pa.array(number))
        ids = pa.array(-entries[:, 1], mask=entries[:, 1] == -NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(number), names, ids, pa.array(entries[:, 0])], ["query", "item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "query bigint, item_id string, doc_id bigint, score bigint")


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries, in blocks of about ``QUERY_WORDS`` words at most."""
    ids, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        longest = (len(text or "") + 1) // 2
        if ids and size + longest > QUERY_WORDS:
            yield Queries.of(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(text)
        size += longest
    if ids:
        yield Queries.of(ids, texts)


def search_documents(docs: DataFrame, items: DataFrame, most: int = 20, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each item: ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, compared without ASCII case. A
    term counts more the fewer documents hold it, and the more often it occurs in a
    document for its length. Ids of documents are integers. Equal scores rank by ascending id, a missing id last;
    repeated documents have a rank each. Every row of ``items`` is a query
    of its own, also with a repeated or missing id. Texts without terms neither find nor are found.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    id_type = items.schema[item_id].dataType
    found = docs.sparkSession.createDataFrame([], "block int, query bigint, item_id string, doc_id bigint, score bigint")
    for block, queries in enumerate(_query_blocks(items.select(F.col(item_id).cast("string"), item_text))):
        if len(queries.vocabulary):
            found = found.unionByName(_best_of_tasks(docs, queries, most).withColumn("block", F.lit(block)))
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    # First among the results of some tasks, so that no query's results of all tasks meet in one.
    for keys in (["block", "query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["block", "query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found.select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
