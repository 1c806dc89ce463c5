"""Drop lines that many documents share, such as menus, notices and footers.

How many documents hold a line is kept in an index that grows batch by batch. The
index is a folder of *runs*: tables of line hashes in order, each with the number of
documents of the batches it covers. A new batch is counted, merge-joined with the
runs to leave out lines that are known to be repeated, and what remains becomes a run of
its own. After every few batches the runs of one level are merged into one run of
the next, so their number grows with the logarithm of the batches.

Only hashes and counts go into the index; texts are read once to hash their
lines and once to drop some. Equal texts are looked at once and counted as often as
they occur, and lines are counted before they are sent anywhere, so neither many
copies nor a line that every page has is a burden for one task.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import BROADCAST_ROWS, corpus_table, small_side, stored
from carelake.sources.storage import _hadoop_path, shared_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = re.compile(r"run-(\d+)-(\d+)-\w+")


class LineIndex:
    """In how many documents lines occur, as levelled runs below ``folder``.

    The folder may be kept and used again for later batches. A line counts as
    repeated from ``min_documents`` documents on; from then on later batches no longer
    count it. A batch whose job failed leaves no run and can be added again.
    Runs that a merge has replaced stay in the folder but are not read.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 10, merged_at_once: int = 4):
        self.spark, self.folder, self.min_documents, self.merged_at_once = spark, folder.rstrip("/"), min_documents, merged_at_once

    def runs(self) -> list[tuple[int, int, str]]:
        """First and last batch and path of every run that no longer run includes."""
        folder, files = _hadoop_path(self.spark, self.folder)
        found = []
        for status in files.listStatus(folder) if files.exists(folder) else []:
            name = _RUN.fullmatch(status.getPath().getName())
            path = f"{self.folder}/{status.getPath().getName()}"
            if name and files.exists(_hadoop_path(self.spark, f"{path}/_SUCCESS")[0]):
                found.append((int(name[1]), int(name[2]), path))
        live: list[tuple[int, int, str]] = []
        for run in sorted(found, key=lambda run: (run[0], -run[1])):
            if not live or run[1] > live[-1][1]:
                live.append(run)
        return live

    def _write(self, counts: DataFrame, first: int, last: int) -> None:
        counts.sortWithinPartitions("line").write.parquet(f"{self.folder}/run-{first:09d}-{last:09d}-{uuid.uuid4().hex}")

    def _read(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        return self.spark.read.schema("line bigint, documents bigint").parquet(*(path for _, _, path in runs))

    def add(self, lines: DataFrame) -> None:
        """Count a batch of ``(line, documents)``, in which a line may have several rows."""
        runs = self.runs()
        batch = runs[-1][1] + 1 if runs else 0
        counts = lines.groupBy("line").agg(F.sum("documents").alias("documents"))
        if runs:
            known = self._read(runs).where(F.col("documents") >= self.min_documents)
            counts = counts.join(known.select("line").hint("merge"), "line", "left_anti")
        self._write(counts, batch, batch)
        covered = self.merged_at_once
        while (batch + 1) % covered == 0:
            covered *= self.merged_at_once
        if (covered := covered // self.merged_at_once) > 1:
            merged = [run for run in self.runs() if run[0] > batch - covered]
            self._write(self._read(merged).groupBy("line").agg(F.sum("documents").alias("documents")), batch + 1 - covered, batch)

    def repeated(self) -> DataFrame:
        """Hashes of all lines that are repeated in the batches so far."""
        counts = self._read(self.runs()).groupBy("line").agg(F.sum("documents").alias("documents"))
        return counts.where(F.col("documents") >= self.min_documents).select("line")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_length: int) -> Column:
    """A hash of every line without outer white space and ASCII case; null for lines shorter than ``min_length``."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))

    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
        return F.when(F.length(key) >= min_length, F.xxhash64(key))

    return F.transform(_lines(lower), hashed)


def _occurrences(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose line is repeated, also if a few lines make up most rows."""
    known = small_side(repeated)
    if known is not repeated:
        return lines.join(known, "line", "left_semi")
    # Fewer lines than BROADCAST_ROWS can have more than that share of all rows.
    counts = stored(lines.groupBy("line").count(), "line_counts")
    most = counts.select(F.sum("count") / BROADCAST_ROWS).scalar()
    busy = F.broadcast(counts.where(F.col("count") > most).join(repeated, "line", "left_semi").select("line"))
    rest = lines.join(busy, "line", "left_anti").join(repeated, "line", "left_semi")
    return lines.join(busy, "line", "left_semi").unionByName(rest)


def _without(lines: Column, dropped: Column) -> Column:
    """The array ``lines`` without the places listed in ``dropped``, put together from the pieces between them."""

    def piece(i: Column) -> Column:
        begin = F.coalesce(F.get(dropped, i - 1) + 1, F.lit(0))
        return F.slice(lines, begin + 1, F.coalesce(F.get(dropped, i), F.size(lines)) - begin)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), piece))


def mark_repeated_lines(docs: DataFrame, text_column: str = "text", min_documents: int = 10, min_length: int = 1, batches: int = 4, index: LineIndex | None = None) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every document.

    Lines end at line feeds. They are compared without outer ASCII white space and
    ASCII case; those with at least ``min_length`` characters that occur in
    ``min_documents`` documents lose all their copies, the first one too. Every row is
    a document, repeated rows included. A null or empty text is one empty line; a null text
    stays null. The documents are counted in ``batches``; an ``index`` of earlier
    documents is extended by them, and its own ``min_documents`` holds. Lines are told apart by
    64-bit hashes. Input columns named like a new one are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "kept_text", "_text_key", "_dropped")
    if index is None:
        folder = shared_folder(spark, "llm/line_index")
        index = LineIndex(spark, folder, min_documents)
        path, files = _hadoop_path(spark, folder)
        files.deleteOnExit(path)
    text = F.col(text_column)
    texts = docs.where(text != "").select(F.md5(text).alias("_text_key"), line_hashes(text, min_length).alias("lines"))
    texts = stored(texts.groupBy("_text_key").agg(F.first("lines").alias("lines"), F.count("*").alias("documents")), "lines")
    for batch in range(batches):
        part = texts.where(F.pmod(F.xxhash64("_text_key"), F.lit(batches)) == batch)
        index.add(part.select(F.explode(F.array_compact(F.array_distinct("lines"))).alias("line"), "documents"))

    lines = texts.select("_text_key", F.posexplode("lines").alias("at", "line")).where("line is not null")
    found = _occurrences(lines, stored(index.repeated(), "repeated_lines"))
    dropped = found.groupBy("_text_key").agg(F.sort_array(F.collect_list("at")).alias("_dropped"))
    # Read back from a table, so that Spark can split the rows of a text with very many copies over tasks.
    marked = docs.withColumn("_text_key", F.md5(text)).join(stored(dropped, "dropped_lines"), "_text_key", "left")
    kept = F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(_without(_lines(text), F.col("_dropped")), "\n"))
    n_dropped = F.coalesce(F.array_size("_dropped"), F.lit(0))
    return marked.select(*docs.columns, F.size(_lines(text)).cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped"), kept.alias("kept_text"))


def drop_repeated_lines(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents without lines that many of them share; see ``mark_repeated_lines``."""
    plain = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    text = f"_{docs.columns.index(text_column)}"
    return mark_repeated_lines(plain, text, **options).withColumn(text, F.col("kept_text")).select(plain.columns).toDF(*docs.columns)


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is kept."""
    marked = mark_repeated_lines(corpus_table(spark, root, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
