"""Data-quality jobs over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import marts, quality
from carelake.plans.inputs import Clock, staged_labs, staged_patients, staged_visits
from carelake.sources.raw import read_raw

CLINICAL_TABLES = ("patients", "visits", "lab_results")
ALL_RAW_TABLES = ("patients", "visits", "lab_results", "patient_updates", "visit_surveys")


def _raw(spark: SparkSession, root: str, names=CLINICAL_TABLES) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in names}


def suite_tables(spark: SparkSession, root: str, clock: Clock = Clock()) -> dict[str, DataFrame]:
    """Raw, staged and mart tables under the names the clinical suite checks."""
    p, v, lab = staged_patients(spark, root, clock), staged_visits(spark, root, clock), staged_labs(spark, root, clock)
    tables = _raw(spark, root)
    tables.update(
        stg_patients=p,
        stg_visits=v,
        stg_lab_results=lab,
        patient_summary=marts.patient_summary(p, v, lab),
        department_metrics=marts.department_metrics(v, lab, clock.run_ts),
    )
    return tables


def quality_report_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """The 26 declared key, not-null and reference checks with failures and status."""
    return quality.quality_report(suite_tables(spark, root, clock))


def full_quality_suite_job(spark: SparkSession, root: str, clock: Clock = Clock(), checks: Sequence[quality.Check] = quality.FULL_SUITE) -> DataFrame:
    """Key, not-null, reference, accepted-value and business-rule checks, or a suite of one's own."""
    return quality.quality_report(suite_tables(spark, root, clock), checks)


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once in each raw extract."""
    return quality.duplicate_keys(_raw(spark, root))


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw child rows whose reference has no parent."""
    return quality.orphan_references(_raw(spark, root))


def unaccepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of coded values outside their accepted lists."""
    return quality.unaccepted_values(_raw(spark, root))


def exact_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return quality.exact_duplicate_rows(_raw(spark, root, ALL_RAW_TABLES))


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL and distinct counts of every raw column."""
    return quality.column_null_profile(_raw(spark, root, ALL_RAW_TABLES))
