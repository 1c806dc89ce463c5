"""Make a training corpus: clean, deduplicate, decontaminate, mix and shard documents.

Every stage reads what the stage before has written, and the tables stay. A run that
stopped goes on after its last complete stage, also in a new session, unless the input has
changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.decontamination import remove_items
from carelake.llm.mixing import mix_documents
from carelake.llm.ngram_join import drop_near_duplicates
from carelake.llm.quality_rules import keep_good_documents
from carelake.llm.sharding import assign_shards
from carelake.llm.tables import corpus_table, stage_result
from carelake.sources.raw import raw_version
from carelake.sources.storage import lasting_folder


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, within limits drawn from texts labelled good."""
    return keep_good_documents(docs, corpus_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut text of the benchmark items out of documents; drop those that mostly consist of it."""
    return remove_items(docs, corpus_table(spark, root, "benchmark"), most_covered=0.5)


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source in the share the mixture gives it."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document: 40 shards of nearly equal bytes."""
    return assign_shards(docs, 40)


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``root``.

    Each stage's table is kept below ``folder``, by default a lasting place for this ``root``.
    """
    folder = folder or lasting_folder(spark, "corpus", root)
    made_from = " ".join(raw_version(spark, root, name) for name in ("documents", "labels", "benchmark"))
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        made_from = f"{made_from} > {name}"
        docs = stage_result(spark, f"{folder}/{name.replace(' ', '_')}", made_from, lambda stage=stage, docs=docs: stage(spark, docs, root))
    return docs
