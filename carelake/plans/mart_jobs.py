"""Mart jobs over a folder of raw tables.

The two marts are stored; a rerun replaces the version that readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import marts
from carelake.plans.inputs import Clock, staged_labs, staged_patients, staged_visits
from carelake.sources.sinks import read_current, write_table
from carelake.sources.storage import lasting_folder


def _stored(spark: SparkSession, root: str, name: str, mart: DataFrame) -> DataFrame:
    path = lasting_folder(spark, name, root)
    write_table(mart, path)
    return read_current(spark, path, schema=mart.schema)


def patient_summary(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Patient mart: one row per staged patient with visit and lab rollups."""
    return marts.patient_summary(
        staged_patients(spark, root, clock), staged_visits(spark, root, clock), staged_labs(spark, root, clock)
    )


def department_metrics(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Department mart: volumes, money, lab counts, rates and categories."""
    return marts.department_metrics(staged_visits(spark, root, clock), staged_labs(spark, root, clock), clock.run_ts)


def patient_summary_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Build and store the patient mart; return the stored rows."""
    return _stored(spark, root, "patient_summary", patient_summary(spark, root, clock))


def department_metrics_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Build and store the department mart; return the stored rows."""
    return _stored(spark, root, "department_metrics", department_metrics(spark, root, clock))


def monthly_trends_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Visits, mean duration and revenue per department and month."""
    return marts.monthly_trends(staged_visits(spark, root, clock))
