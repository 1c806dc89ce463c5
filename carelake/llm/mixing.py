"""Mix the sources of a corpus to target sizes.

A source whose target exceeds its size is first taken whole, as often as it fits;
what is then missing is drawn without replacement, better documents more likely.
For the draw every document gets an exponential random key that is divided by its
weight. The documents with the smallest keys are taken until the target is met.

No source is ever sorted as a whole. Sizes are first summed over ranges of keys,
which shows in which range the last document lies; only that range is sorted. The
result of all this is one limit per source, with which each document decides for
itself, so texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import corpus_table, small_side, stored

#: Ranges of keys into which the documents of a source are summed.
KEY_RANGES = 1 << 14
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    marked = F.regexp_replace(text, f"[{SPACE}]*+[^{SPACE}]++[{SPACE}]*+", "w")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def prose_weight(text: Column) -> Column:
    """A plain measure of quality: the share of letters and spaces in a text, at least a tenth."""
    return F.greatest(F.lit(0.1), F.coalesce(1 - F.try_divide(F.regexp_count(text, F.lit(r"[^\p{L} ]")), F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Add the ``target`` of each source to ``(source, source_size)``.

    Sources in order of code points, null last, have the repeating ``weights`` and
    share the total size by them. No target exceeds ``most`` times its source; what a
    source cannot take is shared again by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size"))
    # From the source that is filled up first: what is left to share, and among which weights.
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    limits = limits.withColumn("_share", left / F.sum("_weight").over(later))
    fair = F.when(F.col("_share") * F.col("_weight") < F.col("_limit"), F.col("_share"))
    level = F.first(fair, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least(F.col("_limit"), level * F.col("_weight")), F.col("_limit"))
    return limits.withColumn("target", target).select("source", "source_size", "target")


def draw(docs: DataFrame, size: Column, weight: Column, key: Column, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0, source_column: str = "source", seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often to take a document).

    ``size`` and ``weight`` are measures of a row; ``key`` names it, so that every
    run draws the same documents. Rows with equal keys are taken or left together.
    Documents without words are taken like others but add nothing; a source without
    words has target 0 and is left out, as is a null or negative weight's document
    until all others are taken. The sizes taken from a source differ from its target
    by half a document at most, apart from equal keys. Input columns named like a new
    one are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    random = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = docs.withColumn("size", size).withColumn("_key", -F.log(random) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-9)))
    docs = docs.withColumn("_range", F.floor(KEY_RANGES * (1 - F.exp(-F.col("_key")))))
    measured = stored(docs.select(F.col(source_column).alias("source"), "size", "_key", "_range"), "mixture")

    ranges = measured.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    sizes = ranges.groupBy("source").agg(F.sum("_size").alias("source_size"))
    plan = source_targets(sizes, weights, most)
    plan = plan.withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = stored(plan.withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size")), "targets")

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    by_source = plan.withColumnRenamed("source", "_source")
    before = F.sum("_size").over(Window.partitionBy("source").orderBy("_range")) - F.col("_size")
    last = ranges.withColumn("_before", before).join(by_source, same_source).where("_before <= _rest and _rest < _before + _size")
    last = last.select("_source", F.col("_range").alias("_last_range"), "_before", "_rest")
    within = measured.join(last, same_source & (F.col("_range") == F.col("_last_range")))
    up_to_here = F.sum("size").over(Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("_before") + up_to_here - F.col("size") / 2 <= F.col("_rest")
    within = within.withColumn("_taken", taken).groupBy("_source", "_last_range")
    limit = within.agg(F.max(F.when(F.col("_taken"), F.col("_key"))).alias("_last_key"))

    plan = small_side(stored(plan.join(limit, same_source, "left").drop("_source", "_rest").withColumnRenamed("source", "_source"), "limits"))
    drawn = (F.col("_range") < F.col("_last_range")) | ((F.col("_range") == F.col("_last_range")) & (F.col("_key") <= F.col("_last_key")))
    copies = (F.col("_whole") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int").alias("copies")
    columns = [c for c in docs.columns if c not in ("_key", "_range")]
    return docs.join(plan, F.col(source_column).eqNullSafe(F.col("_source"))).select(*columns, "source_size", "target", copies)


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents of all sources in the mixture's shares; one taken twice is there twice."""
    plain = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    name = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    text = F.col(name["text"])
    drawn = draw(plain, word_count(text), prose_weight(text), F.struct(name["doc_id"], F.xxhash64(text)), source_column=name["source"])
    return drawn.withColumn("_copy", F.explode(F.expr("array_repeat(0, copies)"))).select(plain.columns).toDF(*docs.columns)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes."""
    docs, text = corpus_table(spark, root, "documents"), F.col("text")
    drawn = draw(docs, word_count(text), prose_weight(text), F.struct("doc_id", F.xxhash64(text)))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "source", "copies")
