"""Merge patient records that stand for one person under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import functions as R

PERSON = ["first_name", "last_name", "date_of_birth"]


def duplicate_members(patients: DataFrame) -> DataFrame:
    """The ids of each person with several: PERSON, patient_id, surviving_patient_id, needs_review.

    The smallest id survives. A group needs review if one of its ids also stands for
    another person of several ids.
    """
    known = patients.where(" and ".join(f"{c} is not null" for c in PERSON)).select(*PERSON, "patient_id").distinct()
    groups = known.groupBy(*PERSON).agg(F.min("patient_id").alias("surviving_patient_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1").drop("ids")
    members = known.join(groups, PERSON)
    shared = members.groupBy("patient_id").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    members = members.join(shared, "patient_id")
    review = members.groupBy(*PERSON).agg(F.bool_or("_shared").alias("needs_review"))
    return members.drop("_shared").join(review, PERSON).select(*PERSON, "patient_id", "surviving_patient_id", "needs_review")


def _with_counts(members: DataFrame, visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Add how many ``visits`` and ``labs`` rows each id has."""
    for name, rows in (("visits", visits), ("labs", labs)):
        members = members.join(rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias(name)), "patient_id", "left")
    return members.fillna(0, ["visits", "labs"])


def merge_plan(patients: DataFrame, visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Per duplicate group: the surviving id and the rows that would move to it."""
    moved = F.col("patient_id") != F.col("surviving_patient_id")
    return _with_counts(duplicate_members(patients), visits, labs).groupBy(*PERSON, "surviving_patient_id", "needs_review").agg(
        F.count_if(moved).alias("moved_ids"),
        F.sum(F.when(moved, F.col("visits")).otherwise(0)).alias("visits_to_move"),
        F.sum(F.when(moved, F.col("labs")).otherwise(0)).alias("lab_results_to_move"),
    ).select(*PERSON, "surviving_patient_id", "moved_ids", "visits_to_move", "lab_results_to_move", "needs_review")


def replaced_ids(members: DataFrame) -> DataFrame:
    """``patient_id`` and the ``surviving_patient_id`` that replaces it, for groups that need no review."""
    return members.where("not needs_review and patient_id <> surviving_patient_id").select("patient_id", "surviving_patient_id")


def move_to_survivor(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """Visits or lab results with replaced patient ids; the number of rows stays."""
    moved = rows.join(replaced, "patient_id", "left").withColumn("patient_id", F.coalesce("surviving_patient_id", "patient_id"))
    return moved.select(*rows.columns)


def merge_report(members: DataFrame, visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Per merged group: ids replaced, rows under the surviving id, its utilization before and after."""
    own = F.col("patient_id") == F.col("surviving_patient_id")
    merged = _with_counts(members.where("not needs_review"), visits, labs).groupBy("surviving_patient_id").agg(
        F.count_if(~own).alias("merged_ids"), F.sum("visits").alias("total_visits"), F.sum("labs").alias("total_lab_tests"),
        F.sum(F.when(own, F.col("visits")).otherwise(0)).alias("_before"))
    return merged.select(
        "surviving_patient_id", "merged_ids", "total_visits", "total_lab_tests",
        R.utilization_category("_before").alias("utilization_before"), R.utilization_category("total_visits").alias("utilization_after"))
