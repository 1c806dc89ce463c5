"""Writers for stored tables.

A stored table is a folder of versions. Each write adds a complete new
version (``v-<UTC time>-<id>``) and readers take the newest committed one, so a
rerun replaces the table for every reader without appending and without
deleting the files earlier runs made. Retention of old versions is left to
the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.storage import _hadoop_path

_VERSION_PREFIX = "v-"
#: Rows that a task writes into partition folders, about.
ROWS_PER_TASK = 1_000_000


def _new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at ``path``, if any."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(_VERSION_PREFIX):
            version = f"{path.rstrip('/')}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")):
                return version
    return None


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan the newest committed version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Store ``df`` as a new version of the table at ``path``; return the version folder."""
    version = f"{path.rstrip('/')}/{_new_version_name()}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def cluster_rows(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition and sort each task's rows by ``cluster_by``.

    Every partition folder gets few files, sorted inside for tight row-group statistics. The rows per
    partition value are counted first, which reads only the partition columns. The number of tasks follows
    from it, as a multiple of the cores so that none is idle at the end, and a value with more than ``ROWS_PER_TASK`` rows (one date holding a third of
    them) is split over several tasks by the first ``cluster_by`` column. Without partition columns the rows are rebalanced evenly.
    """
    keys = [*partition_by, *cluster_by]
    if not partition_by:
        return df.hint("rebalance").sortWithinPartitions(*keys)
    counts = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_rows"))
    total, most = counts.agg(F.sum("_rows"), F.max("_rows")).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-(total or 0) // (ROWS_PER_TASK * cores)))
    if (most or 0) <= ROWS_PER_TASK or not cluster_by:
        return df.repartition(tasks, *partition_by).sortWithinPartitions(*keys)
    # At most one busy value per ROWS_PER_TASK rows, so their list is small.
    busy = counts.where(F.col("_rows") > ROWS_PER_TASK).select(*(F.col(c).alias(f"_{c}") for c in partition_by), F.ceil(F.col("_rows") / ROWS_PER_TASK).alias("_parts"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by))
    part = F.pmod(F.xxhash64(cluster_by[0]), F.coalesce(busy["_parts"], F.lit(1)))
    return df.join(F.broadcast(busy), same, "left").repartition(tasks, *partition_by, part).select(*(df[c] for c in df.columns)).sortWithinPartitions(*keys)


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> str:
    """Store ``df`` with rows ordered by ``cluster_by`` inside each file."""
    return write_table(cluster_rows(df, list(partition_by), list(cluster_by)), path, partition_by)


def write_partitioned(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_by: Sequence[str] = (),
    grain: str = "day",
    partition_col: str | None = None,
) -> str:
    """Store ``df`` partitioned by a date column, or by its month or year.

    With ``grain='day'`` and no ``partition_col`` the date column itself is
    the partition column; otherwise a derived DATE column ``partition_col``
    (the day, or the first day of the month or year) is added.
    """
    if grain == "day" and partition_col is None:
        part = date_col
    else:
        part = partition_col or f"{date_col}_{grain}"
        bucket = F.to_date(F.col(date_col)) if grain == "day" else F.trunc(F.col(date_col), grain)
        df = df.withColumn(part, bucket)
    return write_clustered(df, path, cluster_by, partition_by=[part])


def publish_view(df: DataFrame, name: str) -> None:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
