"""Reports for staff who wait for something: laboratories' turnaround and missed follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import functions as R


def lab_turnaround(labs: DataFrame, reports: DataFrame) -> DataFrame:
    """Per laboratory and test: results, those without a final report, and the median and 90th percentile of hours to it.

    Rows equal in result id, laboratory, test and test time are one result. Its first report with status
    'Final' counts. Percentiles are turnarounds that occur: the smallest that at least half, or nine in ten, don't exceed. They
    are read from counts per turnaround in seconds, so a busy laboratory's results are never sorted in one task.
    """
    results = labs.select("lab_result_id", "lab_name", "test_name", "test_datetime").distinct()
    final = reports.where(F.col("report_status") == "Final").groupBy("lab_result_id").agg(F.min("reported_at").alias("reported_at"))
    timed = results.join(final, "lab_result_id", "left").groupBy("lab_name", "test_name", R.seconds_between("test_datetime", "reported_at").alias("seconds")).agg(
        F.count(F.lit(1)).alias("results"), F.count_if(F.col("reported_at").isNull()).alias("unreported"))
    by_time = Window.partitionBy("lab_name", "test_name").orderBy(F.asc_nulls_last("seconds"))
    known = F.when(F.col("seconds").isNotNull(), F.col("results"))
    timed = timed.withColumn("up_to", F.sum(known).over(by_time)).withColumn("known", F.sum(known).over(Window.partitionBy("lab_name", "test_name")))

    def percentile(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("known"), F.col("seconds"))) / 3600

    return timed.groupBy("lab_name", "test_name").agg(
        F.sum("results").alias("results"), F.sum("unreported").alias("unreported"), percentile(50).alias("median_hours"), percentile(90).alias("p90_hours"))


def missed_followups(visits: DataFrame, as_of) -> DataFrame:
    """Patients who needed a follow-up in a department, whose date has passed, and who have not been back there.

    Only completed visits before ``as_of`` count, and of these the latest day per patient and
    department. ``due_date`` is NULL if a follow-up was required but never scheduled.
    """
    today = F.lit(as_of).cast("date")
    due = F.when(F.col("follow_up_required"), F.col("follow_up_date"))
    days = visits.where((F.col("visit_status") == "Completed") & (F.col("visit_date") < today)).groupBy("patient_id", "department", "visit_date").agg(
        F.coalesce(F.bool_or("follow_up_required"), F.lit(False)).alias("required"), F.min(due).alias("due_date"), F.max(due).alias("last_due"))
    latest = days.groupBy("patient_id", "department").agg(F.max(F.struct("visit_date", "required", "due_date", "last_due")).alias("d"))
    missed = latest.where(F.col("d.required") & (F.col("d.last_due").isNull() | (F.col("d.last_due") < today)))
    return missed.select(
        "patient_id", "department", F.col("d.visit_date").alias("last_visit_date"), F.col("d.due_date").alias("due_date"),
        F.datediff(today, F.col("d.due_date")).cast("bigint").alias("days_overdue"))
