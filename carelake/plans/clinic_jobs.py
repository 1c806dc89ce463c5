"""Jobs that bring the hospital's tables and those of its joined clinic together.

The clinic's tables lie beside the hospital's, named ``clinic_patients``,
``clinic_visits`` and ``clinic_lab_results``, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import marts, merging, staging
from carelake.plans.inputs import Clock, staged_labs, staged_visits
from carelake.schemas import RAW_SCHEMAS
from carelake.sources.raw import read_raw, read_table, table_path
from carelake.sources.sinks import read_current, write_table
from carelake.sources.storage import lasting_folder


def _with_clinic(spark: SparkSession, root: str, name: str) -> DataFrame:
    clinic = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, f"clinic_{name}"))
    return read_raw(spark, root, name).unionByName(clinic)


def _staged(spark: SparkSession, root: str, clock: Clock) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        staging.stg_patients(_with_clinic(spark, root, "patients"), clock.as_of, clock.run_ts),
        staging.stg_visits(_with_clinic(spark, root, "visits"), clock.run_ts),
        staging.stg_lab_results(_with_clinic(spark, root, "lab_results"), clock.as_of, clock.run_ts),
    )


def duplicate_patient_merge_plan_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """What merging each group of possible duplicate patients would move."""
    return merging.merge_plan(*_staged(spark, root, clock))


def merge_duplicate_patients_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Merge duplicate patients and report each merged group.

    Stores ``merge_members`` (all groups, with those that need review and stay
    unmerged), ``replaced_ids`` and the merged ``patients``, ``visits`` and ``lab_results``.
    """
    patients, visits, labs = _staged(spark, root, clock)
    folder = lasting_folder(spark, "merged", root)

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return read_current(spark, f"{folder}/{name}")

    members = stored(merging.duplicate_members(patients), "merge_members")
    replaced = stored(merging.replaced_ids(members), "replaced_ids")
    write_table(patients.join(replaced, "patient_id", "left_anti"), f"{folder}/patients")
    write_table(merging.move_to_survivor(visits, replaced), f"{folder}/visits")
    write_table(merging.move_to_survivor(labs, replaced), f"{folder}/lab_results")
    return merging.merge_report(members, visits, labs)


def environment_comparison_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Compare the department mart of a release in development with production's.

    Production has the hospital's data, development also the clinic's. Each
    environment is a folder that keeps its own ``department_metrics``.
    """
    _, visits, labs = _staged(spark, root, clock)
    builds = {"prod": (staged_visits(spark, root, clock), staged_labs(spark, root, clock)), "dev": (visits, labs)}
    stored = {}
    for name, tables in builds.items():
        folder = lasting_folder(spark, f"environments/{name}", root)
        write_table(marts.department_metrics(*tables, clock.run_ts), f"{folder}/department_metrics")
        stored[name] = read_table(spark, "department_metrics", folder)
    return marts.compare_departments(stored["prod"], stored["dev"])
