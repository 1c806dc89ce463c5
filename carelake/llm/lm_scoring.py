"""Score documents by how much better a model of wanted text predicts them.

Two word-pair models of the same form are counted, one over the wanted documents and
one over the whole corpus, with one vocabulary: the words of the corpus. The score of a document is the mean
difference of the losses of its words, positive if the wanted kind fits it better than
the corpus does. A document's own counts are left out when it is scored; otherwise the
models would know it by heart.

The counts grow with the corpus, so no machine holds them all. Documents are dealt into
blocks, and the counters into pieces by their hash. Every block sends its own counts of
each word and pair to the pieces, which add them up and send the totals back in the same
order. A block thus gets just the part of both models that its documents need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import corpus_table, runs
from carelake.llm.words import SPACED, Words, mix, slices, windows

#: Text in a block.
BLOCK_BYTES = 8 << 20
#: Blocks of counts that one piece adds up; about one in a thousand of its counters is shared by two words or pairs.
PIECE_BLOCKS = 4
#: Weight of the pair counts against the word counts.
PAIR_WEIGHT = 0.6
#: Hashes from which the size of the vocabulary is told; with more words than that, within about one percent.
LEAST_HASHES = 1 << 14


def count_vocabulary(texts: DataFrame) -> int:
    """How many different words the column ``text`` has.

    Hashes are spread evenly, so the place of the smallest ones tells how many there are. A table with fewer
    than ``LEAST_HASHES`` words is counted exactly. Tasks send no more than that many numbers each.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = mix(Words(part.column("text"), SPACED, lower=True).hashes()) >> np.uint64(1)
                if len(least) == LEAST_HASHES:
                    found = found[found < least[-1]]
                least = np.unique(np.concatenate([least, found]))[:LEAST_HASHES]
        yield pa.record_batch({"hash": pa.array(least.view(np.int64))})

    least = texts.select("text").mapInArrow(smallest, "hash bigint").distinct().orderBy("hash").limit(LEAST_HASHES)
    count, last = least.agg(F.count("*"), F.max("hash")).first()
    return count if count < LEAST_HASHES else round((count - 1) / last * 2**63)


class Block:
    """Words and word pairs of some texts, as places in one sorted array of their hashes."""

    def __init__(self, texts: pa.RecordBatch):
        counts, words, pairs, begins, before = [], [], [], [], 0
        for part in slices(texts, "text"):
            found = Words(part.column("text"), SPACED, lower=True)
            hashes = found.hashes()
            pair, begin = windows(hashes, found.first, 2)
            counts.append(found.counts)
            words.append(hashes)
            pairs.append(pair)
            begins.append(begin + before)
            before += len(hashes)
        self.counts = np.concatenate([np.zeros(0, np.int64), *counts])
        self.begin = np.concatenate([np.zeros(0, np.int64), *begins])
        self.hashes, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *words, *pairs]), return_inverse=True)
        self.words, self.pairs = places[:before], places[before:]

    def occurrences(self, texts: np.ndarray) -> np.ndarray:
        """How often each hash occurs in the chosen texts, after the number of all their words."""
        chosen = np.repeat(texts, self.counts)
        places = np.concatenate([self.words[chosen], self.pairs[chosen[self.begin]]])
        return np.concatenate([[chosen.sum()], np.bincount(places, minlength=len(self.hashes))])

    def own(self) -> tuple[np.ndarray, np.ndarray]:
        """For every word and every pair, how often its own text has it."""
        text = np.repeat(np.arange(len(self.counts)), self.counts)

        def repeats(places: np.ndarray, text: np.ndarray) -> np.ndarray:
            _, which, counts = np.unique(text * len(self.hashes) + places, return_inverse=True, return_counts=True)
            return counts[which]

        return repeats(self.words, text), repeats(self.pairs, text[self.begin])

    def losses(self, totals: np.ndarray, own: tuple[np.ndarray, np.ndarray], counted: np.ndarray, vocabulary: int) -> np.ndarray:
        """Mean loss of the words of each text by a model with these totals and a ``vocabulary`` of this size.

        Texts that are ``counted`` in the totals are scored as if they were not.
        """
        in_totals = np.repeat(counted, self.counts)
        every = np.repeat(totals[0] - self.counts * counted, self.counts)
        seen = totals[1:][self.words] - own[0] * in_totals
        pairs = totals[1:][self.pairs] - own[1] * in_totals[self.begin]
        chance = (seen + 1) / (every + vocabulary)
        after = np.minimum(pairs / np.maximum(seen[self.begin], 1), 1.0)
        chance[self.begin + 1] = PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * chance[self.begin + 1]
        sums = np.concatenate([[0], np.cumsum(-np.log(chance))])[np.concatenate([[0], np.cumsum(self.counts)])]
        return np.diff(sums) / np.maximum(self.counts, 1)


def _packed(counts: np.ndarray) -> bytes:
    """Compressed counts; most are small, so equal bytes of all counts stand together."""
    return zstandard.compress(np.ascontiguousarray(counts, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(column: pa.Array) -> np.ndarray:
    """The counts of all rows, first those of the corpus, then those of the wanted documents."""
    packed = [np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint8).reshape(8, -1) for x in column]
    return np.concatenate([np.ascontiguousarray(x.T).view(np.int64).reshape(2, -1) for x in packed], axis=1)


def _texts(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """The documents among the rows, and which of them other rows name as wanted."""
    named = rows.column("wanted")
    texts, ids = rows.filter(pc.invert(named)), rows.filter(named).column("id")
    return texts, np.asarray(pc.is_in(texts.column("id"), value_set=ids), bool)


def _send_counts(pieces: int):
    """Count the words and pairs of each block, for the corpus and for the wanted documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "block"):
            texts, wanted = _texts(rows)
            block = Block(texts)
            counts = np.stack([block.occurrences(np.ones(len(texts), bool)), block.occurrences(wanted)])
            # The number of all words stands first, under the hash 0.
            hashes = np.concatenate([np.zeros(1, np.uint64), block.hashes])
            piece = ((hashes >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
            parts = list(zip(cuts[:-1], cuts[1:], strict=True))
            yield pa.record_batch({
                "block": pa.array(np.full(len(parts), rows.column("block")[0].as_py())), "piece": pa.array(piece[cuts[:-1]]),
                "hashes": pa.array([hashes[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary()),
                "counts": pa.array([_packed(counts[:, a:b]) for a, b in parts], pa.binary()),
            })

    return work


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the counts of each block with the totals over all blocks."""
    for rows in runs(batches, "piece"):
        hashes = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("hashes")]
        places = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        totals = np.stack([np.bincount(places, weights=kind) for kind in _unpacked(rows.column("counts"))])[:, places]
        ends = np.cumsum([len(x) for x in hashes])[:-1]
        yield pa.record_batch({
            "block": rows.column("block"), "piece": rows.column("piece"),
            "totals": pa.array([_packed(part) for part in np.split(totals, ends, axis=1)], pa.binary()),
        })


def _score(vocabulary: int):
    """Score the texts of each block with the totals that precede them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "block"):
            answers = len(rows) - rows.column("piece").null_count
            texts, chosen = _texts(rows.slice(answers))
            block = Block(texts)
            own = block.own()
            totals = _unpacked(rows.column("totals").slice(0, answers))
            counted = (np.ones(len(texts), bool), chosen)
            corpus, wanted = (block.losses(kind, own, part, vocabulary) for kind, part in zip(totals, counted, strict=True))
            none = block.counts == 0
            yield pa.record_batch({
                "id": texts.column("id"), "n_words": pa.array(block.counts), "wanted_loss": pa.array(wanted, mask=none),
                "corpus_loss": pa.array(corpus, mask=none), "score": pa.array(np.where(none, 0.0, corpus - wanted)),
            })

    return work


def _dealt(df: DataFrame, key: str, *order: Column) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *order)


def score_likeness(docs: DataFrame, wanted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all ``docs`` by their likeness to those whose ids are in ``wanted``.

    Returns one row per document: the id, ``n_words``, ``wanted_loss``, ``corpus_loss``
    (means per word, without the document's own counts) and ``score``, which is
    ``corpus_loss - wanted_loss``. Texts
    without words, and null, have null losses and score 0. Words are separated by white
    space and counted without ASCII case. A document without id is never wanted; rows
    that repeat an id are all wanted if it is, and handled by one task. Ids in
    ``wanted`` may repeat or be unknown. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(blocks)).alias("block")
    texts = docs.select(block, "id", "text")

    ids = wanted.select(F.col(id_column).cast(kind).alias("id"), F.lit(None).cast("string").alias("text")).where("id is not null")
    marked = texts.withColumn("wanted", F.lit(False)).unionByName(ids.select(block, "id", "text").withColumn("wanted", F.lit(True)))
    counts = _dealt(marked, "block").mapInArrow(_send_counts(blocks // PIECE_BLOCKS + 1), "block bigint, piece bigint, hashes binary, counts binary")
    totals = _dealt(counts, "piece").mapInArrow(_add_up, "block bigint, piece bigint, totals binary")
    both = marked.unionByName(totals, allowMissingColumns=True)
    return _dealt(both, "block", F.col("piece").asc_nulls_last()).mapInArrow(_score(count_vocabulary(docs)), f"id {kind}, n_words bigint, wanted_loss double, corpus_loss double, score double").withColumnRenamed("id", id_column)


def document_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much each document is like those labelled good, against the whole corpus."""
    good = corpus_table(spark, root, "labels").where("quality = 1")
    return score_likeness(corpus_table(spark, root, "documents"), good)
