"""Scans of raw extracts and stored tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import RAW_SCHEMAS
from carelake.sources.releases import Warehouse
from carelake.sources.sinks import read_current
from carelake.sources.storage import _hadoop_path


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan raw table ``name`` below ``root`` with its declared schema.

    If extracts were landed below ``root``, the table is the newest landed one;
    otherwise it is the Parquet table of that name.
    The declared schema is also the column order, so later projections and
    filters prune and push down into the Parquet scan.
    """
    landed = Warehouse(spark, root).tables().get(name)
    if landed is not None:
        return landed.read(spark)
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def raw_version(spark: SparkSession, root: str, name: str) -> str:
    """A name for the present content of a raw table: it changes when a file is added, removed or written again. Empty if there is no such table."""
    landed = Warehouse(spark, root).tables().get(name)
    path, files = _hadoop_path(spark, table_path(root, name) if landed is None else landed.base)
    if not files.exists(path):
        return ""
    listed, found = files.listFiles(path, True), []
    while listed.hasNext():
        file = listed.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scan a stored table: a catalog table, or the newest version below ``namespace`` when that is a path."""
    if namespace is None:
        return spark.table(name)
    if "/" in namespace or ":" in namespace:
        return read_current(spark, f"{namespace.rstrip('/')}/{name}")
    return spark.table(f"{namespace}.{name}")
