"""A quality classifier that compresses texts with what it knows of good and bad ones.

A text compresses better with a dictionary of texts like it. Every text is
compressed twice in short chunks, once with a dictionary of good texts and once
with one of bad texts. The normalised difference of the two sizes, together with
how well the text compresses at all and how long it is, gives a probability; the
weights of these figures are fitted on labelled texts outside both dictionaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import add_text_columns, corpus_table, stored
from carelake.llm.words import utf8

#: Short chunks keep a long text from becoming its own dictionary.
CHUNK_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class Classifier:
    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, figures: np.ndarray) -> np.ndarray:
        """Probability that texts with these figures are good."""
        return _probability(_standardised(figures, self.centre, self.scale), self.weights)


def _standardised(figures: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(figures)), (figures - centre) / scale])


def _probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def _compressor(texts: bytes) -> zstandard.ZstdCompressor:
    if len(texts) < 8:
        return zstandard.ZstdCompressor(level=LEVEL)
    known = zstandard.ZstdCompressionDict(texts, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known)


def _figures(text_column: str, good: bytes, bad: bytes) -> Callable[[], Callable[[pa.RecordBatch], np.ndarray]]:
    def prepare() -> Callable[[pa.RecordBatch], np.ndarray]:
        with_good, with_bad = _compressor(good), _compressor(bad)

        def work(part: pa.RecordBatch) -> np.ndarray:
            data, offsets = utf8(part.column(text_column))
            rows = np.zeros((part.num_rows, 3))
            for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                chunks = [data[i : min(i + CHUNK_BYTES, end)].tobytes() for i in range(begin, end, CHUNK_BYTES)]
                if chunks:
                    near, far = (sum(len(c.compress(x)) for x in chunks) for c in (with_good, with_bad))
                    rows[row] = (far - near) / (far + near), np.log((end - begin) / (far + near)), np.log(end - begin)
            difference, ratio, length = rows.T
            return np.column_stack([rows, difference**2, ratio**2, difference * ratio, ratio * length])

        return work

    return prepare


def _fitted(figures: np.ndarray, good: np.ndarray, steps: int = 50, ridge: float = 0.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by damped Newton steps; with labels of one kind only, nearly constant."""
    centre, scale = (figures.mean(axis=0), figures.std(axis=0) + 1e-6) if len(figures) else (np.zeros(7), np.ones(7))
    rows = _standardised(figures, centre, scale) if len(figures) else np.zeros((0, 8))
    weights, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], ridge)

    def loss(w: np.ndarray) -> float:
        p = _probability(rows, w)
        return -np.log(np.where(good, p, 1 - p)).sum() + (penalty * w * w).sum() / 2

    for _ in range(steps):
        p = _probability(rows, weights)
        slope = rows.T @ (good - p) - penalty * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return centre, scale, weights


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    dictionary_rows: int = 1000, excerpt: int = 1500, fitted_rows: int = 8000,
) -> Classifier:
    """Learn from documents labelled 1 (good) or 0 (bad) in ``labels``.

    At most ``dictionary_rows`` excerpts of ``excerpt`` characters per label make the
    dictionaries, and at most ``fitted_rows`` whole texts fit the weights. A hash of
    the id chooses them from the labels, the same in every run; only then are their
    texts read. Other labels, null ids and null or empty texts are ignored.
    """
    chance = F.xxhash64(id_column)
    labels = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label_column).alias("label"), chance.alias("_chance"))
    for_weights = F.pmod("_chance", F.lit(3)) == 0

    def first(rows: DataFrame, most: int) -> DataFrame:
        return rows.orderBy("_chance", "label").limit(most)

    chosen = first(labels.where(for_weights), fitted_rows).withColumn("use", F.lit("weights"))
    for label in (0, 1):
        chosen = chosen.union(first(labels.where(~for_weights & (F.col("label") == label)), dictionary_rows).withColumn("use", F.lit("dictionary")))
    # The number of chosen rows is bounded, so they may go to every task.
    chosen = F.broadcast(stored(chosen, "chosen_labels"))
    texts = docs.where(F.length(text_column) > 0).select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    texts = stored(texts.join(chosen, "_id"), "labelled_texts")

    begin = (F.pmod(F.shiftright("_chance", 20), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1) + 1).cast("int")
    excerpts = texts.where("use = 'dictionary'").select("label", "_chance", F.substr("text", begin, F.lit(excerpt)).alias("text"))
    excerpts = sorted(excerpts.collect())
    known = ["\n".join(row.text for row in excerpts if row.label == label).encode() for label in (1, 0)]
    figures = _figures("text", *known)

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        work = figures()
        return lambda part: [pa.array(list(work(part)), pa.list_(pa.float64()))]

    measured = texts.where("use = 'weights'").select("text", "label")
    measured = sorted(add_text_columns(measured, "text", "figures array<double>", prepare, keep_text=False).collect())
    return Classifier(*known, *_fitted(np.array([row.figures for row in measured]), np.array([row.label for row in measured], float)))


def score_quality(docs: DataFrame, classifier: Classifier, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability that a text is good.

    Whole texts are scored. Null and empty texts have the score of a text about
    which nothing is known but its length. An input column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        known = shared.value
        work = _figures(text_column, known.good, known.bad)()
        return lambda part: [pa.array(known.score(work(part)))]

    return add_text_columns(docs, text_column, "score double", prepare, keep_text)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "quality")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5 == 0
    classifier = fit(docs, labels.where(~held_out))
    scored = score_quality(docs.withColumn("held_out", held_out), classifier, keep_text=False)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
