"""Visit sequences per patient: episodes of care and return visits.

Windows partition by patient, which would put every row of a very busy
patient (a placeholder id can hold a large share of all visits) into one
task. The windows therefore run over distinct (patient_id, visit_date) rows,
which map-side aggregation produces first: a patient then contributes at
most one row per calendar day, however many visits it has. The per-day
result joins back on (patient_id, visit_date), a key that spreads a busy
patient over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import functions as R


def _visit_days(visits: DataFrame) -> DataFrame:
    return visits.groupBy("patient_id", "visit_date").agg(F.count(F.lit(1)).alias("visits"))


def care_episodes(visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Split each patient's visits into episodes separated by more than ``gap_days`` days.

    One row per episode: patient_id, episode_number (1 for the earliest),
    first and last visit date, and the visit rows in it.
    """
    w = Window.partitionBy("patient_id").orderBy("visit_date")
    gap = F.datediff(F.col("visit_date"), F.lag("visit_date").over(w))
    starts = F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0)
    days = _visit_days(visits).withColumn("_start", starts)
    numbered = days.withColumn(
        "episode_number",
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )
    return numbered.groupBy("patient_id", "episode_number").agg(
        F.min("visit_date").alias("episode_start"),
        F.max("visit_date").alias("episode_end"),
        F.sum("visits").cast("bigint").alias("visits"),
    )


def readmission_flags(visits: DataFrame, days: int = 30) -> DataFrame:
    """Completed visits flagged when the patient has another completed visit 1 to ``days`` days later.

    A return-visit proxy (the data has no admissions). Same-day visits,
    repeated rows included, are not returns: the next distinct later date of
    the patient decides.
    """
    completed = visits.where(F.col("visit_status") == "Completed")
    w = Window.partitionBy("patient_id").orderBy("visit_date")
    next_day = F.lead("visit_date").over(w)
    flags = (
        completed.select("patient_id", "visit_date")
        .distinct()
        .select(
            "patient_id",
            "visit_date",
            F.coalesce(F.datediff(next_day, F.col("visit_date")) <= days, F.lit(False)).alias("readmitted"),
        )
    )
    return completed.select("visit_id", "patient_id", "department", "visit_date").join(
        flags, ["patient_id", "visit_date"]
    ).select("visit_id", "patient_id", "department", "visit_date", "readmitted")


def readmission_rate(flags: DataFrame) -> DataFrame:
    """Per department: completed visits, returns within the window and their percentage."""
    return (
        flags.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("total_discharges"),
            F.count_if(F.col("readmitted")).alias("readmissions"),
        )
        .withColumn("readmission_rate", R.percentage("readmissions", "total_discharges"))
    )


def lab_visit_consistency(visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Lab results that disagree with their visit: another patient, or tested before the visit.

    Each lab with a visit id pairs with every staged visit of that id; one
    row per pair and issue. Visits are first reduced to distinct
    (visit_id, patient_id, visit_date) with a row count, so a repeated visit
    id costs one row per distinct version and its pairs are re-expanded only
    for the (few) disagreeing labs.
    """
    v = visits.groupBy("visit_id", F.col("patient_id").alias("_visit_patient"), F.col("visit_date").alias("_visit_date")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    pairs = labs.where(F.col("visit_id").isNotNull()).select("lab_result_id", "visit_id", "patient_id", "test_date").join(
        v, "visit_id"
    )
    issues = F.filter(
        F.array(
            F.when(~F.col("patient_id").eqNullSafe(F.col("_visit_patient")), F.lit("patient_mismatch")),
            F.when(F.col("test_date") < F.col("_visit_date"), F.lit("test_before_visit")),
        ),
        lambda x: x.isNotNull(),
    )
    flagged = pairs.select("lab_result_id", "visit_id", "_copies", F.explode(issues).alias("issue"))
    # Re-expand each disagreeing pair once per visit copy.
    return flagged.select(
        "lab_result_id", "visit_id", "issue", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_n")
    ).drop("_n")
