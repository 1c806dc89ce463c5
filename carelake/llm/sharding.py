"""Cut a corpus into shards of nearly equal bytes.

Texts are put in order of a hash, so every shard is a random part of the corpus
and equal texts stay together. The order is divided into atomic groups that are
never cut. Among all ways to cut the ordered groups into consecutive shards, the
cuts chosen have the smallest possible largest shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import corpus_table, stored
from carelake.operators.ranking import number_rows

#: Atomic groups at least, as a power of two, and per shard. While texts are fewer, nearly every text is its own group.
GROUP_BITS, GROUPS_PER_SHARD = 16, 64
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16


def capacity(sizes: Sequence[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` consecutive shards hold all groups."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    largest = int(np.max(sizes)) if len(ends) else 0
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while low < high:
        middle = (low + high) // 2
        filled = 0
        for _ in range(shards):
            fits = int(np.searchsorted(ends, filled + middle, "right"))
            filled = int(ends[fits - 1]) if fits else 0
        low, high = (low, middle) if filled == total else (middle + 1, high)
    return low


def cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """First group of every shard but the first, for the smallest possible largest shard.

    Of the places the capacity allows for a cut, the one nearest to an even
    division is taken, so that the last shards are not left short.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    total, most = int(ends[-1]), capacity(sizes, shards)
    needed, at = [len(sizes)], len(sizes)
    for _ in range(shards - 1):
        at = int(np.searchsorted(ends, ends[at] - most, "left"))
        needed.append(at)
    found, at = [], 0
    for i, least in zip(range(1, shards), reversed(needed[1:]), strict=True):
        reach = int(np.searchsorted(ends, ends[at] + most, "right")) - 1
        even = int(np.searchsorted(ends, i * total / shards, "left"))
        if even and i * total / shards - ends[even - 1] < ends[min(even, len(sizes))] - i * total / shards:
            even -= 1
        at = min(max(even, least, at), reach)
        found.append(at)
    return found


def document_bytes(text: Column) -> Column:
    """Bytes a document takes in a shard; a null text takes none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def _listed(numbers: Sequence[int]) -> Column:
    """A constant array, also of very many numbers."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def _count_up_to(value: Column, ordered: Sequence[int]) -> Column:
    """How many of the ``ordered`` numbers are not above ``value``, by binary search."""
    steps = [1 << i for i in reversed(range(len(ordered).bit_length()))]
    if not steps:
        return F.lit(0)
    numbers = _listed(ordered)
    return F.aggregate(_listed(steps).cast("array<int>"), F.lit(0), lambda at, step: at + F.when(F.get(numbers, at + step - 1) <= value, step).otherwise(0))


def assign_shards(docs: DataFrame, shards: int, text_column: str = "text") -> DataFrame:
    """Add the column ``shard`` (from 0), nearly equal in bytes, without moving any row.

    Equal texts share a shard, null texts too; a text whose copies outweigh an even
    share makes its shard larger. More shards than texts leave some empty. An input
    column ``shard`` is replaced. The sizes of all atomic groups go to the driver: 64 to 128 numbers
    per shard, however large the corpus is.
    """
    bits = max(GROUP_BITS, (shards * GROUPS_PER_SHARD - 1).bit_length())
    group = F.shiftrightunsigned(F.xxhash64(text_column), 64 - bits)
    groups = docs.groupBy(group.alias("group")).agg(F.sum(document_bytes(F.col(text_column))).alias("size")).toArrow()
    places, sizes = (np.asarray(groups.column(name).combine_chunks()) for name in ("group", "size"))
    order = np.argsort(places)
    firsts = np.append(places[order], 1 << bits)[np.array(cuts(sizes[order], shards), np.int64)]
    return docs.withColumn("shard", _count_up_to(group, firsts.tolist()))


def shard_manifest(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document its size, checksum, shard, and its slot in the shard, gapless from 0."""
    text = F.col(text_column)
    listed = assign_shards(docs.select(id_column, text_column), shards, text_column).select(
        F.col(id_column).alias("doc_id"), document_bytes(text).alias("size"), F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.xxhash64(text).alias("_order"))
    listed = stored(listed, "manifest")
    rows = dict(listed.groupBy("shard").count().collect())  # one row per shard
    before = np.cumsum([0, *(rows.get(i, 0) for i in range(shards))]).tolist()
    numbered = number_rows(listed, [F.col("shard"), F.col("_order"), F.col("doc_id"), F.col("text_crc32")])
    first = F.get(_listed(before), F.col("shard"))
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("position") - 1 - first).cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_manifest(corpus_table(spark, root, "documents"), 40)
