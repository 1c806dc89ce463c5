"""Hospital stays from recorded admissions: bed census, lengths of stay and readmissions.

An admission without a discharge is a patient still in bed. One discharged before it
began is an error of the record and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import functions as R

#: Stands for the end of a stay that has not ended.
_NEVER = "9999-12-31 00:00:00"


def _valid(admissions: DataFrame) -> DataFrame:
    return admissions.where(F.col("discharged_at").isNull() | (F.col("discharged_at") >= F.col("admitted_at")))


def bed_census(admissions: DataFrame, until="2024-12-31") -> DataFrame:
    """Per department and day: beds occupied at the midnight that ends it, admissions and discharges.

    Days on which all three are 0 are left out, as are days after ``until``. Admissions are
    first counted per department and day, so the running sum and the days between two events cost the same
    however many patients there are.
    """
    moves = _valid(admissions).select("department", F.inline(F.array(
        F.struct(F.to_date("admitted_at").alias("day"), F.lit(1).alias("admitted"), F.lit(0).alias("discharged")),
        F.struct(F.to_date("discharged_at").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged")),
    )))
    days = moves.where(F.col("day") <= F.lit(until).cast("date")).groupBy("department", "day").agg(F.sum("admitted").alias("admissions"), F.sum("discharged").alias("discharges"))
    by_day = Window.partitionBy("department").orderBy("day")
    beds = F.sum(F.col("admissions") - F.col("discharges")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    next_event = F.coalesce(F.lead("day").over(by_day), F.date_add(F.lit(until).cast("date"), 1))
    days = days.select("*", beds.alias("occupied_beds"), F.date_sub(next_event, 1).alias("last_day"))
    # Beds stay occupied on the days up to the next event.
    last_shown = F.when(F.col("occupied_beds") > 0, F.col("last_day")).otherwise(F.col("day"))
    days = days.withColumn("shown", F.explode(F.sequence("day", last_shown)))
    here = F.col("shown") == F.col("day")
    return days.select(
        "department", F.col("shown").alias("day"), "occupied_beds", F.when(here, F.col("admissions")).otherwise(0).alias("admissions"),
        F.when(here, F.col("discharges")).otherwise(0).alias("discharges"))


def _joined(stays: DataFrame, *keys: str) -> DataFrame:
    """Stays that overlap or touch become one. ``last`` orders their ends and names the last department."""
    order = Window.partitionBy(*keys).orderBy("begins", "last")
    earlier_end = F.max("last.ends").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = F.when(earlier_end.isNull() | (F.col("begins") > earlier_end), 1).otherwise(0)
    numbered = stays.withColumn("_begun", begun).withColumn("_stay", F.sum("_begun").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_stay").agg(F.min("begins").alias("begins"), F.max("last").alias("last")).drop("_stay")


def hospital_stays(admissions: DataFrame) -> DataFrame:
    """Admissions of a patient that overlap or touch, joined into stays: ``(patient_id, department, begins, ends)``.

    A transfer to another ward continues a stay. It belongs to the department that it ended
    in; ``ends`` is NULL while it lasts. Admissions without patient are left out. Those of
    one month are joined first, which leaves few rows of a placeholder patient that many admissions share.
    """
    last = F.struct(F.coalesce("discharged_at", F.lit(_NEVER).cast("timestamp_ntz")).alias("ends"), "admission_id", "department")
    rows = _valid(admissions).where(F.col("patient_id").isNotNull()).select("patient_id", F.trunc("admitted_at", "month").alias("month"), F.col("admitted_at").alias("begins"), last.alias("last"))
    stays = _joined(_joined(rows, "patient_id", "month").drop("month"), "patient_id")
    ends = F.nullif(F.col("last.ends"), F.lit(_NEVER).cast("timestamp_ntz"))
    return stays.select("patient_id", F.col("last.department").alias("department"), "begins", ends.alias("ends"))


def _days(stay_seconds) -> F.Column:
    return stay_seconds / 86_400


def inpatient_report(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Per department: discharges, mean length of stay in days, and returns within ``days`` times 24 hours."""
    by_patient = Window.partitionBy("patient_id").orderBy("begins")
    wait = R.seconds_between("ends", F.lead("begins").over(by_patient))
    stays = hospital_stays(admissions).withColumn("wait", wait).where(F.col("ends").isNotNull())
    counted = stays.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_discharges"),
        _days(F.avg(R.seconds_between("begins", "ends"))).alias("avg_length_of_stay"),
        F.count_if(F.col("wait") <= days * 86_400).alias("readmissions"),
    )
    return counted.withColumn("readmission_rate", R.percentage("readmissions", "total_discharges"))


def _insured(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``insurance_type`` that each row's patient had on its ``day``; of several, the one that began last."""
    covers = (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("day")))
    keys = days.select("patient_id", "day").distinct()
    held = keys.join(periods, "patient_id").where(covers).groupBy("patient_id", "day").agg(
        F.max(F.struct("valid_from", "period_id", "insurance_type")).alias("held"))
    return days.join(held, ["patient_id", "day"], "left").withColumn("insurance_type", F.col("held.insurance_type"))


def insurance_type_report(visits: DataFrame, admissions: DataFrame, periods: DataFrame) -> DataFrame:
    """Patients, visits, revenue, stays and mean length of stay per type of insurance at the time.

    Visits are summed per patient and day before they meet the insurance periods. Visits and stays
    without a known type are one row.
    """
    per_day = visits.groupBy("patient_id", F.col("visit_date").alias("day")).agg(F.count(F.lit(1)).alias("visits"), F.sum("visit_cost").alias("revenue"))
    of_visits = _insured(per_day, periods).groupBy("insurance_type").agg(
        F.count_distinct("patient_id").alias("patients"), F.sum("visits").alias("visits"), F.sum("revenue").alias("total_revenue"))
    ended = hospital_stays(admissions).where(F.col("ends").isNotNull())
    ended = ended.select("patient_id", F.to_date("begins").alias("day"), R.seconds_between("begins", "ends").alias("seconds"))
    of_stays = _insured(ended, periods).groupBy("insurance_type").agg(F.count(F.lit(1)).alias("stays"), _days(F.avg("seconds")).alias("avg_length_of_stay"))
    zero = F.lit(0).cast("bigint")
    return of_visits.unionByName(of_stays, allowMissingColumns=True).groupBy("insurance_type").agg(
        F.coalesce(F.sum("patients"), zero).alias("patients"), F.coalesce(F.sum("visits"), zero).alias("visits"), F.sum("total_revenue").alias("total_revenue"),
        F.coalesce(F.sum("stays"), zero).alias("stays"), F.max("avg_length_of_stay").alias("avg_length_of_stay"))
