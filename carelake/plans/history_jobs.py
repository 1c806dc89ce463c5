"""Change-feed jobs: incremental selection, upsert and type-2 history of patients."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import history
from carelake.sources.keyed import KeyedTable
from carelake.sources.raw import raw_version, read_raw
from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.sinks import read_current, write_table
from carelake.sources.storage import is_directory, lasting_folder

# Arrival cutoff standing in for what an earlier incremental run had loaded.
EARLIER_LOAD_CUTOFF = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
# Moment at which the point-in-time attributes are read.
AS_OF_MOMENT = dt.datetime(2022, 6, 30)


def incremental_patient_rows_job(spark: SparkSession, root: str, cutoff: dt.datetime = EARLIER_LOAD_CUTOFF) -> DataFrame:
    """Change rows newer than everything an earlier run (rows received before ``cutoff``) loaded."""
    updates = read_raw(spark, root, "patient_updates")
    target = updates.where(F.col("received_at") < F.lit(cutoff))
    return history.incremental_rows(updates, target, "updated_date")


def upsert_patients_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole change feed to the patient table; store and return the new version."""
    target = history.with_updated_date(read_raw(spark, root, "patients"))
    result = history.upsert(target, read_raw(spark, root, "patient_updates"))
    path = lasting_folder(spark, "patients_current", root)
    write_table(result, path)
    return read_current(spark, path)


def load_patient_changes(spark: SparkSession, path: str, arrived: DataFrame) -> None:
    """Merge the changes newer than the last load into the patient table stored at ``path``.

    Late changes, not newer than the newest one loaded, are skipped. Changes whose
    columns differ from the table's are refused.
    """
    table = read_current(spark, path)
    new = history.incremental_rows(arrived, table)
    merged = history.upsert(table, new)  # also refuses other columns when nothing is new
    if not new.isEmpty():
        write_table(merged, path)


def merge_patient_changes(table: KeyedTable, arrived: DataFrame) -> int:
    """Like ``load_patient_changes``, but rewrite only the buckets of changed patients; return their number."""
    new = history.incremental_rows(arrived, table.read())
    history.upsert(table.read(), new)  # refuses other columns also when nothing is new
    return table.change(new, history.upsert)


def incremental_patient_load_job(spark: SparkSession, root: str, cutoff: dt.datetime = EARLIER_LOAD_CUTOFF) -> DataFrame:
    """Start a patient table and load its changes twice: those received before ``cutoff``, then all."""
    table = KeyedTable(spark, lasting_folder(spark, "patients_by_key", root), "patient_id")
    table.create(history.with_updated_date(read_raw(spark, root, "patients")))
    updates = read_raw(spark, root, "patient_updates")
    merge_patient_changes(table, updates.where(F.col("received_at") < F.lit(cutoff)))
    merge_patient_changes(table, updates)
    return table.read()


def update_patient_history(spark: SparkSession, folder: str, changes: DataFrame, made_from: str = "") -> DataFrame:
    """Apply batches of changes to the history stored in ``folder``; return all versions.

    Closed versions never change again. They stay in the files that earlier updates
    wrote, and only the open ones are read and written anew. Batches applied before
    change nothing. If ``made_from`` names the same feed as at the last
    update, nothing is read from it or written.
    """
    warehouse = Warehouse(spark, folder)
    tables = warehouse.tables()
    if not tables or not made_from or tables["open"].made_from != made_from:
        versions = history.snapshot(changes, tables["open"].read(spark).drop("is_current") if tables else None)
        base, batch = f"{warehouse.folder}/versions", f"batch={uuid.uuid4().hex}"
        versions.write.partitionBy("is_current").parquet(f"{base}/{batch}")
        now_open, now_closed = ([part] if is_directory(spark, f"{base}/{part}") else [] for part in (f"{batch}/is_current=true", f"{batch}/is_current=false"))
        closed = [*(tables["closed"].parts if tables else ()), *now_closed]
        warehouse.release({
            "open": StoredTable(base, tuple(now_open), versions.schema, made_from), "closed": StoredTable(base, tuple(closed), versions.schema, made_from)})
        tables = warehouse.tables()
    return tables["closed"].read(spark).unionByName(tables["open"].read(spark))


def snapshot_patients_job(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Apply the change feed's daily batches to the stored patient history and return it.

    The history is kept for the tables of ``root``, or in ``history_path``. A run adds what the
    feed has brought since the last one.
    """
    folder = history_path or lasting_folder(spark, "patient_history", root)
    return update_patient_history(spark, folder, read_raw(spark, root, "patient_updates"), raw_version(spark, root, "patient_updates"))


def patient_attributes_as_of_job(spark: SparkSession, root: str, at: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """Patient attributes valid at ``at`` according to the stored history, which is first brought up to date if the feed has grown."""
    return history.attributes_as_of(snapshot_patients_job(spark, root), at)


def late_patient_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that arrived after a newer change of the same patient."""
    return history.late_changes(read_raw(spark, root, "patient_updates"))
