"""Staging models: row-wise cleaning of the raw extracts.

Each model is a filter plus a projection: no shuffle, so it runs in the same
stage as the scan, and its key filters (``IS NOT NULL``) reach the Parquet
reader as pushed filters. Repeated rows and repeated ids are kept; duplicate
and orphan detection is the job of the quality checks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import functions as R
from carelake.schemas import LAB_RESULTS, PATIENTS

# Fields a raw row must carry to be staged, per table, in the order reported.
REQUIRED_FIELDS = {
    "patients": ["patient_id"],
    "visits": ["visit_id", "patient_id", "visit_date"],
    "lab_results": ["lab_result_id", "patient_id", "test_date"],
}


def run_timestamp(run_ts) -> Column:
    """The build time as a TIMESTAMP literal; a naive datetime is read as UTC."""
    if isinstance(run_ts, Column):
        return run_ts
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts).cast("timestamp")


def require_keys(df: DataFrame, cols) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-NULL (pushed into the scan)."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def stg_patients(raw: DataFrame, as_of, run_ts) -> DataFrame:
    """Clean raw patients.

    Drops rows without ``patient_id``; upper-cases and trims names, lower-cases
    and trims email; derives calendar-year age and age group; flags email and
    phone validity; stamps ``created_date`` and ``updated_date`` with the build
    time.
    """
    ts = run_timestamp(run_ts)
    age = R.calculate_age("date_of_birth", as_of)
    email = R.normalize_email("email")
    return require_keys(raw, REQUIRED_FIELDS["patients"]).select(
        "patient_id",
        R.normalize_name("first_name").alias("first_name"),
        R.normalize_name("last_name").alias("last_name"),
        "date_of_birth",
        age.alias("age"),
        R.age_group(age).alias("age_group"),
        email.alias("email"),
        *PATIENTS.fieldNames()[5:],
        ts.alias("created_date"),
        ts.alias("updated_date"),
        R.is_valid_email(email).alias("has_valid_email"),
        R.has_valid_phone("phone").alias("has_valid_phone"),
    )


def stg_visits(raw: DataFrame, run_ts) -> DataFrame:
    """Clean raw visits.

    Drops rows missing ``visit_id``, ``patient_id`` or ``visit_date``; combines
    date and time; classifies care and visit length; flags insurance coverage
    and scheduled follow-up; stamps the build time.
    """
    ts = run_timestamp(run_ts)
    return require_keys(raw, REQUIRED_FIELDS["visits"]).select(
        "visit_id",
        "patient_id",
        "visit_date",
        "visit_time",
        R.combine_datetime("visit_date", "visit_time").alias("visit_datetime"),
        "department",
        "doctor_name",
        "doctor_specialty",
        "visit_type",
        R.care_category("visit_type").alias("care_category"),
        "chief_complaint",
        "diagnosis",
        "diagnosis_code",
        "treatment_plan",
        "duration_minutes",
        R.visit_length_category("duration_minutes").alias("visit_length_category"),
        "visit_cost",
        "insurance_coverage",
        "patient_payment",
        "visit_status",
        "follow_up_required",
        "follow_up_date",
        ts.alias("created_date"),
        ts.alias("updated_date"),
        R.has_insurance_coverage("visit_cost", "insurance_coverage").alias("has_insurance_coverage"),
        R.has_scheduled_followup("follow_up_required", "follow_up_date").alias("has_scheduled_followup"),
    )


def stg_lab_results(raw: DataFrame, as_of, run_ts) -> DataFrame:
    """Clean raw lab results.

    Drops rows missing ``lab_result_id``, ``patient_id`` or ``test_date``;
    combines date and time; parses numeric results; flags results outside the
    reference range; maps interpretations to categories; stamps the build time
    and the age of the result in days.
    """
    ts = run_timestamp(run_ts)
    # Columns of their own, so that the text is parsed once per row and not again for each use of the number.
    parsed = require_keys(raw, REQUIRED_FIELDS["lab_results"]).withColumn("numeric_result_value", R.numeric_result_value("test_type", "result_value"))
    parsed = parsed.withColumn("is_abnormal", R.is_abnormal("numeric_result_value", "reference_range_min", "reference_range_max"))
    return parsed.select(
        *LAB_RESULTS.fieldNames()[:8],
        R.combine_datetime("test_date", "test_time").alias("test_datetime"),
        "result_value",
        "result_unit",
        "reference_range_min",
        "reference_range_max",
        "numeric_result_value",
        "is_abnormal",
        "result_interpretation",
        R.result_category("result_interpretation").alias("result_category"),
        *LAB_RESULTS.fieldNames()[13:],
        ts.alias("created_date"),
        ts.alias("updated_date"),
        R.result_status("is_abnormal").alias("result_status"),
        R.days_since("test_date", as_of).alias("days_since_test"),
    )


def rejected_rows(raw: DataFrame, table_name: str, record_id: str | None = None) -> DataFrame:
    """Raw rows a staging model drops, naming the missing required fields.

    One row per raw row with at least one required field NULL: ``table_name``,
    ``record_id`` (the row's first column, possibly NULL) and ``missing`` (the
    NULL required fields in declared order, joined by ',').
    """
    required = REQUIRED_FIELDS[table_name]
    rid = record_id or raw.columns[0]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    any_missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return raw.where(any_missing).select(
        F.lit(table_name).alias("table_name"),
        F.col(rid).cast("string").alias("record_id"),
        missing.alias("missing"),
    )
