"""Tables for research without anything that identifies a patient.

Ids become keyed hashes (HMAC-SHA256). The secret reaches the tasks inside a Python
function, because a value in a SQL expression would show up in plans and event logs.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ages above this are given as the next year, since very old patients are few.
OLDEST = 89


def id_keys(secret: bytes, kind: str) -> Callable[[str], Column]:
    """A function that turns ids of one kind into keys nobody can compute without the secret."""

    @F.pandas_udf("string")
    def key(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else hmac.digest(secret, f"{kind}:{i}".encode(), "sha256").hex())

    return key


def research_visits(visits: DataFrame, secret: bytes) -> DataFrame:
    """One row per visit row; dates become the year and the days since the patient's first visit."""
    first = visits.groupBy("patient_id").agg(F.min("visit_date").alias("_first"))
    return visits.join(first, "patient_id").select(
        id_keys(secret, "patient")("patient_id").alias("patient_key"), id_keys(secret, "visit")("visit_id").alias("visit_key"),
        F.year("visit_date").alias("visit_year"), F.datediff("visit_date", "_first").cast("bigint").alias("days_since_first_visit"),
        "department", "visit_type", "care_category", "diagnosis_code", "duration_minutes", "visit_cost", "visit_status")


def research_patients(patients: DataFrame, secret: bytes) -> DataFrame:
    """State, gender, blood type and age of each patient row."""
    age = F.when(F.col("age") > OLDEST, OLDEST + 1).otherwise(F.col("age")).cast("bigint")
    return patients.select(id_keys(secret, "patient")("patient_id").alias("patient_key"), "state", "gender", "blood_type", age.alias("age"))


def research_labs(labs: DataFrame, secret: bytes) -> DataFrame:
    """Numeric value and category of each result row, without its text."""
    return labs.select(
        id_keys(secret, "patient")("patient_id").alias("patient_key"), id_keys(secret, "visit")("visit_id").alias("visit_key"),
        F.year("test_date").alias("test_year"), "test_name", "numeric_result_value", "result_unit", "result_category")
