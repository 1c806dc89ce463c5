"""Near-duplicate documents: a Jaccard join on word n-grams.

Two documents are linked when the sets of their word n-grams overlap enough.
The join finds all such links without comparing all pairs:

1. Equal sets are one *member*; the rest of the join sees it once.
2. Two similar sets share an n-gram among the first few of each, in any order
   common to all sets. The order puts rare n-grams first (by a count table of
   fixed size), so texts do not meet because of a passage that many quote.
3. Members that meet are dealt into tiles by n-gram and size band. In a tile,
   hashed bitmaps stand for the sets: bits that only one of two bitmaps has
   bound the overlap from above, and most pairs end there.
4. Members joined by the remaining pairs form candidate groups. Only their
   sorted n-gram arrays are shuffled, and the arrays are intersected exactly.

Steps 3 and 4 look for what hangs together, not for all pairs: once two members
are in one group, they need not be compared again. A large tile is cut into
blocks, and pairs of blocks go to different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.tables import corpus_table, hashed_counts, runs, small_side, stored
from carelake.llm.words import SPACED, Words, mix, slices, windows

#: Counters of the table that orders n-grams by how common they are, as a power of two.
COUNTER_BITS = 20
#: Largest table that marks the documents whose arrays are needed, as a power of two.
MARK_BITS = 26
#: Members and n-grams in a block of a tile.
BLOCK_MEMBERS = 2048
BLOCK_NGRAMS = 2_000_000


def ngram_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of lower-cased words, and where each text's begin.

    A text of fewer words has one n-gram, all of them; a text without words has none.
    """
    words = Words(column, SPACED, lower=True)
    hashes = words.hashes()
    found, begin = windows(hashes, words.first, size)
    for fewer in range(1, size):
        start = words.first[:-1][words.counts == fewer]
        whole = np.zeros(len(start), np.uint64)
        for i in range(fewer):
            whole = mix(whole + hashes[start + i])
        found, begin = np.concatenate([found, whole]), np.concatenate([begin, start])
    order = np.argsort(begin, kind="stable")
    return found[order], np.searchsorted(begin[order], words.first)


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    found, first = ngram_hashes(column, size)
    return [np.unique(found[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def _member(ngrams: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(mix(np.add.reduce(mix(ngrams), keepdims=True) + np.uint64(len(ngrams)))[0].view(np.int64))


def _needed(size: int, percent: int) -> int:
    """Overlap that a set needs at least with any set it is similar to."""
    return -(-percent * size // 100)


def _bitmap(ngrams: np.ndarray, bits: int) -> np.ndarray:
    marks = np.zeros(bits, bool)
    marks[(ngrams & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks)


def _width(size: int) -> int:
    """Bits of a bitmap: a power of two, as many as the set has n-grams or more."""
    return max(64, 1 << (size - 1).bit_length())


def _spanning(sizes: np.ndarray, bitmaps: np.ndarray, percent: int, exact: Callable | None = None) -> list[tuple[int, int]]:
    """Pairs that join what similar pairs join, with as few pairs as possible.

    A pair fails when its sizes, the bound of its bitmaps or the exact test
    say that it is not similar.
    """
    rest, links = np.arange(len(sizes)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            own, n, m = bitmaps[i], int(sizes[i]), sizes[rest]
            overlap = np.minimum(n, m)
            near = np.flatnonzero(100 * overlap >= percent * np.maximum(n, m))
            other = bitmaps[rest[near]]
            only_own = np.bitwise_count(own & ~other).sum(axis=1, dtype=np.int64)
            only_other = np.bitwise_count(other & ~own).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(n - only_own, m[near] - only_other)
            near = near[(100 + percent) * overlap >= percent * (n + m[near])]
            if exact is not None and len(near):
                near = near[exact(i, rest[near])]
            found = rest[near]
            links += [(int(i), int(j)) for j in found]
            queue += found.tolist()
            rest = np.delete(rest, near)
    return links


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _folded(bitmap: np.ndarray, length: int) -> np.ndarray:
    """A bitmap cut to a smaller width: the bit of an n-gram is its hash modulo the width."""
    while len(bitmap) > length:
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return bitmap


def _in_blocks(df: DataFrame, blocks: str, key: list[str]) -> DataFrame:
    """Deal the rows of a key into blocks, and every two blocks into a tile of their own."""
    own = F.pmod(F.xxhash64("member"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)).alias("_other")
    df = df.withColumn("_own", own).select("*", other)
    return df.withColumn("tile", F.xxhash64(*key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other")


def _tiled(df: DataFrame, work: Callable) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile").mapInArrow(work, "a bigint, b bigint").distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id among all documents that links lead to.
    Words are separated by white space and compared without ASCII case; a text
    of fewer than ``size`` words is one n-gram. Documents without words (null,
    empty or blank texts) and documents without id are linked with nothing;
    they have their own id as component. Rows that repeat an id are one
    document, with the links of all of them. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), size)
                yield pa.record_batch({
                    "id": part.column("id"),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "member": pa.array([_member(s) if len(s) else None for s in sets], pa.int64()),
                    "bitmap": pa.array([_bitmap(s, _width(len(s))).tobytes() if len(s) else None for s in sets], pa.binary()),
                })

    sets = stored(docs.mapInArrow(describe, f"id {id_type}, n bigint, member bigint, bitmap binary"), "sets")
    members = sets.where("id is not null and member is not null").groupBy("member").agg(F.min("id").alias("id"), F.min("n").alias("n"))
    candidates = components(_candidates(docs, sets, size, percent))
    links = _exact_links(docs, members.join(candidates.withColumnRenamed("node", "member"), "member"), size, percent)
    groups = components(links).withColumnRenamed("node", "member")

    named = sets.where("id is not null and member is not null").select("id", "member").distinct()
    named = named.join(groups, "member", "left").withColumn("component", F.coalesce("component", "member"))
    named = _with_repeated_ids(named)
    first = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_id = named.select("id", "component").distinct().join(first, "component").groupBy("id").agg(F.min("component_id").alias("component_id"))
    return sets.select("id", "n").join(of_id, "id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _with_repeated_ids(named: DataFrame) -> DataFrame:
    """Join the groups of an id that has several different texts."""
    spread = named.groupBy("id").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("id")
    spread = stored(spread, "repeated_ids")
    if spread.isEmpty():
        return named
    of_id = named.join(spread, "id").select("id", "component").distinct()
    lowest = of_id.groupBy("id").agg(F.min("component").alias("a"))
    merged = components(of_id.join(lowest, "id").select("a", F.col("component").alias("b")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("_merged"))
    return named.join(merged, "component", "left").withColumn("component", F.coalesce("_merged", "component")).drop("_merged")


def _candidates(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of members that join all members whose bitmaps allow them to be similar."""
    common = docs.sparkSession.sparkContext.broadcast(
        np.minimum(hashed_counts(docs, "text", lambda texts: ngram_hashes(texts, size)[0], COUNTER_BITS), (1 << 32) - 1).astype(np.uint32))

    def first_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = common.value, set()
        for batch in batches:
            for part in slices(batch, "text"):
                keys, members = [], []
                for ngrams in _sets(part.column("text"), size):
                    if len(ngrams) and (member := _member(ngrams)) not in seen:
                        seen.add(member)
                        first = len(ngrams) - _needed(len(ngrams), percent) + 1
                        often = counts[(ngrams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                        # Equal counts keep the order of the sorted hashes.
                        keys.append(ngrams[np.argsort(often, kind="stable")[:first]])
                        members.append(np.full(first, member))
                if keys:
                    yield pa.record_batch({"ngram": pa.array(np.concatenate(keys).view(np.int64)), "member": pa.array(np.concatenate(members))})

    met = docs.where("id is not null").mapInArrow(first_ngrams, "ngram bigint, member bigint").repartition("ngram")
    one_ngram = Window.partitionBy("ngram")
    met = met.select("*", F.min("member").over(one_ngram).alias("least"), F.max("member").over(one_ngram).alias("most"))
    met = stored(met.where("least <> most").select("ngram", "member").distinct(), "met")
    # N-grams shared by the same members say the same; one of them is enough.
    shared = met.groupBy("ngram").agg(F.count("*").alias("many"), F.sum(F.xxhash64("member") % (1 << 40)).alias("who"), F.min("member").alias("least"), F.max("member").alias("most"))
    shared = shared.groupBy("many", "who", "least", "most").agg(F.min("ngram").alias("ngram")).select("ngram", "many")
    met = met.join(shared, "ngram")

    bitmaps = sets.where("member is not null").select("member", "n", "bitmap").dropDuplicates(["member"])
    band = F.floor(F.log("n") / log(100 / percent))
    tiles = met.join(bitmaps, "member").withColumn("blocks", F.ceil(F.col("many") / BLOCK_MEMBERS))
    # Similar sets are in one band or in neighbouring ones.
    tiles = _in_blocks(tiles.withColumn("band", F.explode(F.array(band, band - 1))), "blocks", ["ngram", "band"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: set[tuple[int, int]] = set()
        for tile in runs(batches, "tile"):
            if tile.num_rows > 1:
                members = tile.column("member").to_pylist()
                bitmaps = [np.frombuffer(x.as_buffer(), np.uint8) for x in tile.column("bitmap")]
                length = min(map(len, bitmaps))
                bitmaps = np.stack([_folded(x, length) for x in bitmaps]).view(np.uint64)
                pairs.update((members[i], members[j]) for i, j in _spanning(np.asarray(tile.column("n")), bitmaps, percent))
            if len(pairs) > 100_000:
                yield _links(list(pairs))
                pairs.clear()
        yield _links(list(pairs))

    return _tiled(tiles.select("tile", "member", "n", "bitmap"), compare)


def _exact_links(docs: DataFrame, grouped: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that join all members of a candidate group that are really similar.

    ``grouped`` has for every member of a group one document with its text.
    """
    grouped = stored(grouped, "grouped")
    # Sixteen places per document keep the share of unneeded arrays small.
    bits = min(MARK_BITS, max(16, grouped.count().bit_length() + 4))
    marks = hashed_counts(grouped.select(F.xxhash64("id").alias("hash")), "hash", _as_hashes, bits, bool)
    marked = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = marked.value
        for batch in batches:
            at = (_as_hashes(batch.column("hash")) >> np.uint64(64 - bits)).astype(np.int64)
            wanted = (marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            for part in slices(batch.filter(pa.array(wanted.astype(bool))), "text"):
                sets = _sets(part.column("text"), size)
                yield pa.record_batch({
                    "member": pa.array([_member(s) if len(s) else None for s in sets], pa.int64()),
                    "id": part.column("id"),
                    "ngrams": pa.array([s.tobytes() for s in sets], pa.binary()),
                })

    id_type = docs.schema["id"].dataType.simpleString()
    texts = docs.where("id is not null").withColumn("hash", F.xxhash64("id")).mapInArrow(arrays, f"member bigint, id {id_type}, ngrams binary")
    weight = grouped.groupBy("component").agg(F.sum("n").alias("weight")).where("weight > 0")
    grouped = grouped.join(weight, "component").withColumn("blocks", F.ceil(F.col("weight") / BLOCK_NGRAMS))
    tiles = _in_blocks(texts.join(grouped, ["member", "id"]).dropDuplicates(["member"]), "blocks", ["component"])

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            members = tile.column("member").to_pylist()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("ngrams")]
            sizes = np.array([len(s) for s in sets])
            width = min(_width(int(sizes.max())), 1 << 14)
            bitmaps = np.stack([_bitmap(s, width) for s in sets]).view(np.uint64)

            def similar(i: int, others: np.ndarray, sets=sets, sizes=sizes) -> np.ndarray:
                own, every = sets[i], np.concatenate([sets[j] for j in others])
                at = np.minimum(np.searchsorted(own, every), len(own) - 1)
                begin = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
                overlap = np.add.reduceat((own[at] == every).astype(np.int64), begin)
                return (100 + percent) * overlap >= percent * (len(own) + sizes[others])

            yield _links([(members[i], members[j]) for i, j in _spanning(sizes, bitmaps, percent, similar)])

    return _tiled(tiles.select("tile", "member", "ngrams"), intersect)


def _as_hashes(column: pa.Array) -> np.ndarray:
    return np.asarray(column).view(np.uint64)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat both id and text are one row afterwards. Different texts of one
    id are parts of one document and stay together. Documents without words or
    without id are kept. All columns stay as they are.
    """
    groups = stored(similar_documents(docs).where("n_shingles > 0 and doc_id is not null"), "near_duplicates")
    extra = small_side(stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "extra_ids"))
    repeated = small_side(stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_rows"))
    docs = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, similarity 0.75."""
    return similar_documents(corpus_table(spark, root, "documents"))
