"""Erasing patients from the raw tables and from all that was derived from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.erasure import remaining_rows
from carelake.plans.history_jobs import update_patient_history
from carelake.plans.incremental import refresh_warehouse
from carelake.plans.inputs import Clock
from carelake.sources.raw import read_raw
from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.sinks import write_table
from carelake.sources.storage import shared_folder

TABLES = ("patients", "visits", "lab_results", "patient_updates", "visit_surveys", "admissions", "lab_reports", "insurance_periods")


def erase_patients(spark: SparkSession, root: str, patients: DataFrame, target: str, clock: Clock | None = None) -> DataFrame:
    """Store the tables of ``root`` without the given patients in the new folder ``target``.

    ``{target}/raw`` gets the raw tables, ``{target}/warehouse`` the staged tables and marts and ``{target}/history`` the
    patient history, all made from the remaining rows, so nothing in ``target`` is older than the
    erasure. Point readers there, then delete ``root`` and everything built from it: those copies still
    hold the patients, and this job deletes no files. Returns rows before and rows erased per table.
    """
    target = target.rstrip("/")
    tables = {name: read_raw(spark, root, name) for name in TABLES}
    stored = {}
    for name, rest in remaining_rows(tables, patients).items():
        stored[name] = StoredTable(write_table(rest, f"{target}/raw/{name}"), ("",), rest.schema)
    Warehouse(spark, f"{target}/raw").release(stored)
    refresh_warehouse(spark, {name: stored[name].read(spark) for name in ("patients", "visits", "lab_results")}, f"{target}/warehouse", clock)
    update_patient_history(spark, f"{target}/history", stored["patient_updates"].read(spark))
    # What was not stored was erased; counting both tables reads no column.
    rows = F.count(F.lit(1))
    counts = [
        tables[name].agg(rows.alias("rows_before")).crossJoin(stored[name].read(spark).agg(rows.alias("rows_after")))
        .select(F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_erased"))
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def erase_patients_job(spark: SparkSession, root: str, clock: Clock = Clock(), state: str = "WA") -> DataFrame:
    """Erase all patients who live in one state."""
    patients = read_raw(spark, root, "patients").where(F.col("state") == state)
    return erase_patients(spark, root, patients, shared_folder(spark, "erased"), clock)
