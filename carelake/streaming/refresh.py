"""Scheduled and continuous refreshes built on Structured Streaming.

Each refresh reads a folder of arriving files with a declared schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped: files already committed are never read again and a batch that
failed half-way is replayed in full. ``trigger(availableNow=True)`` processes
every file present at start and then stops, which is how a scheduled
(hourly or nightly) refresh runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.history import latest_per_key
from carelake.operators.staging import stg_visits
from carelake.sources.keyed import KeyedTable
from carelake.sources.sinks import latest_version, read_current, write_table
from carelake.sources.storage import is_directory


def file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of ``source`` with a declared schema.

    ``source`` is a folder (every file in it), or a single file, which is
    watched as the files of its folder carrying its name.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, source):
        return reader.load(source)
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder or ".")


def stage_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    stage: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Stage every newly arrived file of ``source`` and append the rows to the Parquet folder ``sink``.

    Staging is row by row, so the query keeps no state beyond the list of
    files done. The file sink commits each batch atomically with the
    checkpoint, so a restart neither loses nor repeats rows. Runs until the
    files present at start are processed, then returns.
    """
    staged = stage(file_stream(spark, source, schema, file_format, max_files_per_trigger))
    query = (
        staged.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def department_visit_counts(staged_visits: DataFrame) -> DataFrame:
    """Running visit counts per department (NULL is one group)."""
    return staged_visits.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_if(F.col("visit_status") == "Completed").alias("completed_visits"),
        F.count_if(F.col("visit_type") == "Emergency").alias("emergency_visits"),
        F.sum("visit_cost").alias("total_revenue"),
    )


def department_visit_counts_stream(
    spark: SparkSession,
    source: str,
    dest: str,
    checkpoint: str,
    run_ts,
    schema: T.StructType | None = None,
) -> None:
    """Keep per-department visit counts current as visit files arrive.

    The aggregation state (one row per department) lives in the checkpoint's
    state store, so a restart continues the counts and never counts a file
    twice. After every trigger the complete table is published as a new
    version of ``dest``.
    """
    from carelake.schemas import VISITS

    visits = file_stream(spark, source, schema or VISITS)
    counts = department_visit_counts(stg_visits(visits, run_ts))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, dest)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_latest(
    current: DataFrame,
    changes: DataFrame,
    key: str = "patient_id",
    order: tuple[str, ...] = ("updated_date", "change_seq"),
) -> DataFrame:
    """Merge a batch of changes into a table that keeps each key's latest change.

    A stored row survives when its (updated_date, change_seq) is greater than
    every incoming change of its key; rows never changed (``updated_date``
    NULL) always lose. Keys without an incoming change keep all their rows
    (repeats included), and NULL keys are never touched. The merge is
    idempotent and order-free, so replaying a batch or receiving batches out
    of order gives the same table.

    Stored and incoming rows are unioned and shuffled once by key: a window
    per key (at most the key's stored repeats plus one incoming row) decides
    which rows stay, so the table is not joined twice against the changes.
    """
    columns = current.columns
    incoming = latest_per_key(changes.select(*columns), key, list(order)).withColumn("_incoming", F.lit(1))
    stored = current.where(F.col(key).isNotNull()).withColumn("_incoming", F.lit(0))
    rank = F.struct(
        F.coalesce(F.col(order[0]), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        F.coalesce(F.col(order[1]), F.lit(-(2**63)).cast("bigint")),
        F.col("_incoming"),
    )
    per_key = Window.partitionBy(key)
    ranked = stored.unionByName(incoming).select(
        *columns,
        rank.alias("_rank"),
        F.max("_incoming").over(per_key).alias("_changed"),
        F.max(rank).over(per_key).alias("_best"),
    )
    merged = ranked.where((F.col("_changed") == 0) | (F.col("_rank") == F.col("_best"))).select(*columns)
    return merged.unionByName(current.where(F.col(key).isNull()))


def apply_change_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    initial: DataFrame,
    table: str | KeyedTable,
    checkpoint: str,
    key: str = "patient_id",
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply a change feed, micro-batch by micro-batch, to a stored current-state table.

    ``initial`` (the table before any change, with NULL ``updated_date`` and
    ``change_seq``) is stored first if ``table`` has no version yet. Each
    micro-batch reads the newest committed version, merges its changes with
    ``merge_latest`` and stores the result as a new version; each version is
    read from files, so lineage never grows across batches. A batch replayed
    after a failure merges into its own earlier output, which the idempotent
    merge leaves unchanged. Of a ``KeyedTable`` only the buckets with changed keys are
    read and written.
    """
    columns, keyed = initial.columns, isinstance(table, KeyedTable)
    if keyed and not table.exists():
        table.create(initial)
    elif not keyed and latest_version(spark, table) is None:
        write_table(initial, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(*columns)
        if keyed:
            table.change(changes, lambda rows, changes: merge_latest(rows, changes, key))
        else:
            write_table(merge_latest(read_current(spark, table).select(*columns), changes, key), table)

    query = (
        file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
