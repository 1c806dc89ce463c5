"""Streaming refresh jobs over the raw folder.

Each job keeps its checkpoint and output below the session's shared folder,
runs its stream until every present file is processed, and returns the
output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import history, staging
from carelake.plans.inputs import Clock
from carelake.schemas import LAB_RESULTS, PATIENT_UPDATES, PATIENTS, VISITS
from carelake.sources.keyed import KeyedTable
from carelake.sources.raw import read_raw, table_path
from carelake.sources.sinks import read_current
from carelake.sources.storage import lasting_folder
from carelake.streaming import refresh


def _stage_stream(spark, root, name, schema, stage) -> DataFrame:
    base = lasting_folder(spark, f"stream_{name}", root)
    refresh.stage_file_stream(spark, table_path(root, name), schema, stage, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_stage_patients_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Stage newly arrived patient files into the staged patients folder."""
    return _stage_stream(spark, root, "patients", PATIENTS, lambda df: staging.stg_patients(df, clock.as_of, clock.run_ts))


def stream_stage_visits_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Stage newly arrived visit files into the staged visits folder."""
    return _stage_stream(spark, root, "visits", VISITS, lambda df: staging.stg_visits(df, clock.run_ts))


def stream_stage_lab_results_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Stage newly arrived lab result files into the staged labs folder."""
    return _stage_stream(
        spark, root, "lab_results", LAB_RESULTS, lambda df: staging.stg_lab_results(df, clock.as_of, clock.run_ts)
    )


def stream_department_visit_counts_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Running per-department visit counts, republished after each trigger."""
    base = lasting_folder(spark, "stream_department_visit_counts", root)
    refresh.department_visit_counts_stream(
        spark, table_path(root, "visits"), f"{base}/table", f"{base}/checkpoint", clock.run_ts
    )
    return read_current(spark, f"{base}/table")


def stream_patient_upserts_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the patient change feed as a stream to the current-patients table."""
    base = lasting_folder(spark, "stream_patient_upserts", root)
    initial = history.with_updated_date(read_raw(spark, root, "patients")).withColumn(
        "change_seq", F.lit(None).cast("bigint")
    )
    table = KeyedTable(spark, f"{base}/by_key", "patient_id")
    refresh.apply_change_stream(spark, table_path(root, "patient_updates"), PATIENT_UPDATES, initial, table, f"{base}/by_key_checkpoint")
    return table.read().drop("change_seq")
