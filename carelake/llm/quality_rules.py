"""Quality rules: counts of a text, and bands of how well it compresses.

Ordinary prose compresses about as well as other prose of its length. Text that
shrinks much further repeats itself; text that hardly shrinks is noise, such as
encoded data. Both the whole document and its fixed-size chunks are measured,
so that a long repetitive part does not hide in a long document.

How well prose compresses depends on the corpus. The fixed bands are wide enough for
prose of any kind; ``learn_limits`` draws narrower ones from texts that are known to be good.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import add_text_columns, corpus_table
from carelake.llm.words import SPACED, Words, mix, windows

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_LINE_END = np.arange(256) != ord("\n")

COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "compression double, odd_chunks double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Band:
    """Allowed compression ratios of texts of ``size`` bytes or more."""

    size: int
    least: float
    most: float


#: By text length: a longer text has more to refer back to, and compresses better.
#: From 1,000 bytes the lower limits lie between base64 and Chinese, the densest prose. Base64
#: reaches 1.28 below 1,500 bytes, 1.33 in longer texts and 1.4 if these are indented; Chinese
#: starts at 1.29 for 1,000 bytes, 1.41 for 1,500 and 1.5 for 2,000.
DOCUMENT_BANDS = (Band(0, 0.0, 3.0), Band(300, 1.05, 3.5), Band(1_000, 1.285, 4.0), Band(1_500, 1.35, 4.0), Band(2_000, 1.42, 4.0), Band(10_000, 1.5, 6.0))
CHUNK_BYTES = 2048
CHUNK_BANDS = (Band(CHUNK_BYTES // 2, 1.285, 4.0), Band(1_500, 1.35, 4.0), Band(2_000, 1.42, 4.0))

#: Sizes from which texts in scripts of about one byte per character get a limit of their own, if enough good ones are known.
LEARNED_SIZES, LEAST_EXAMPLES = (300, 600, 1_000, 1_500, 2_000, 3_000, 5_000, 10_000, 20_000, 50_000), 100
BYTES_PER_CHARACTER = 1.25


def _within(bands: Sequence[Band], size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes compresses within the band of its length."""
    band = max((b for b in bands if b.size <= size), key=lambda b: b.size)
    return band.least <= ratio <= band.most


def _per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks stand between every two edges."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges])


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    found, begin = windows(words.hashes(), words.first, size)
    text = np.searchsorted(words.first, begin, "right").astype(np.uint64)
    _, which, counts = np.unique(found ^ mix(text), return_inverse=True, return_counts=True)
    covered, again = np.zeros(len(words), bool), begin[counts[which] > 1]
    for i in range(size):
        covered[again + i] = True
    return _per_text(covered, words.first)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = Words(texts, _NOT_LINE_END)
    filled = np.concatenate([[0], np.cumsum(SPACED[lines.data], dtype=np.int64)])
    wanted = filled[lines.end] > filled[lines.start]
    text = np.repeat(np.arange(len(texts)), lines.counts)[wanted]
    _, first = np.unique(lines.hashes()[wanted] ^ mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def _rules(text_column: str, bands: Sequence[Band], chunk_bytes: int, chunk_bands: Sequence[Band], most_odd: float, learned: Sequence[Band]) -> Callable[[], Callable]:
    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        compressor = zstandard.ZstdCompressor(level=3)
        least_chunk = min(b.size for b in chunk_bands)

        def ratio(text: bytes) -> float:
            return len(text) / len(compressor.compress(text))

        def odd(text: bytes) -> float:
            """Share of the chunks outside their band; a short rest of the text is no chunk."""
            chunks = [text[i : i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
            chunks = [x for x in chunks if len(x) >= least_chunk]
            return sum(not _within(chunk_bands, len(x), ratio(x)) for x in chunks) / len(chunks) if chunks else 0.0

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            texts = part.column(text_column)
            words = Words(texts, SPACED)
            counts, repeated = words.counts, _repeated_words(words)
            starts = (words.data & 0xC0) != 0x80
            dense = np.diff(words.offsets) <= BYTES_PER_CHARACTER * _per_text(starts, words.offsets)
            whole, odd_chunks, kept = [], [], []
            for begin, end, known in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), dense.tolist(), strict=True):
                text = words.data[begin:end].tobytes()
                whole.append(ratio(text))
                odd_chunks.append(odd(text))
                usual = not known or _within((Band(0, 0.0, np.inf), *learned), len(text), whole[-1])
                kept.append(usual and _within(bands, len(text), whole[-1]) and odd_chunks[-1] <= most_odd)
            failed = (counts < 50) | (100 * repeated > 50 * counts)
            return [
                pa.array(counts), pa.array(_per_text(SPACED[words.data] & starts, words.offsets)),
                pa.array(_per_text(_SYMBOLS[words.data], words.offsets)), pa.array(_repeated_lines(texts)), pa.array(repeated),
                pa.array(whole, pa.float64()), pa.array(odd_chunks, pa.float64()), pa.array(failed), pa.array(np.array(kept, bool) & ~failed),
            ]

        return work

    return prepare


def judge_quality(
    docs: DataFrame, text_column: str = "text", bands: Sequence[Band] = DOCUMENT_BANDS, chunk_bytes: int = CHUNK_BYTES, chunk_bands: Sequence[Band] = CHUNK_BANDS, most_odd: float = 0.25, keep_text: bool = True,
    learned: Sequence[Band] = (),
) -> DataFrame:
    """Add counts of each text, its compression ratios and the verdict ``kept``.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words
    inside three-word sequences that the text has twice or more, ``n_dup_lines``
    the lines equal to an earlier one. ``base_failed`` marks texts of fewer than
    50 words, or with more than half of their words in repeated sequences. Other
    texts are kept if the whole text compresses within the band of its length and
    at most ``most_odd`` of its chunks lie outside the ``chunk_bands``. The ``learned`` bands hold besides for texts with
    at most ``BYTES_PER_CHARACTER``.

    Null, empty and blank texts have no words and fail. Equal rows get equal
    verdicts. Input columns named like a new one are replaced.
    """
    return add_text_columns(docs, text_column, COLUMNS, _rules(text_column, bands, chunk_bytes, chunk_bands, most_odd, learned), keep_text)


def learn_limits(docs: DataFrame, labels: DataFrame, kept_share: float = 0.995) -> list[Band]:
    """Upper limits of compression by length, under which ``kept_share`` of the texts labelled good (quality 1) stay.

    Every good text is measured. The ratios are counted in steps of a thousandth, so the counts
    stay few however many texts there are. Lengths with fewer than ``LEAST_EXAMPLES`` good texts, and
    texts in scripts with more bytes per character, get no limit.
    """
    text = F.col("text")
    texts = docs.where(F.octet_length(text) <= BYTES_PER_CHARACTER * F.length(text)).select("doc_id", "text", F.octet_length(text).alias("size"))
    length = sum((F.col("size") >= size).cast("int") for size in LEARNED_SIZES) - 1
    # The labels meet the measured ratios, not the texts: a join of large tables moves its rows.
    measured = judge_quality(texts, keep_text=False).where("kept").select("doc_id", length.alias("length"), F.ceil(F.col("compression") * 1000).alias("thousandths"))
    good = measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    counts = good.groupBy("length", "thousandths").count().toPandas().sort_values("thousandths")
    limits = []
    for i, size in enumerate(LEARNED_SIZES):
        alike = counts[counts["length"] == i]
        upto, known = alike["count"].cumsum().to_numpy(), alike["count"].sum()
        limits.append(Band(size, 0.0, float(alike["thousandths"].iloc[np.searchsorted(upto, kept_share * known)]) / 1000 if known >= LEAST_EXAMPLES else np.inf))
    return limits


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(docs, keep_text=False, learned=learn_limits(docs, corpus_table(spark, root, "labels")))


def keep_good_documents(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged; ``labels`` of some of them narrow the limits."""
    learned = learn_limits(docs.select("doc_id", "text"), labels) if labels is not None else ()
    plain = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    text = f"_{docs.columns.index('text')}"
    return judge_quality(plain, text, learned=learned).where("kept").select(plain.columns).toDF(*docs.columns)
