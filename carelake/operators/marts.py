"""Marts: per-patient and per-department rollups of the staged tables.

Facts are aggregated to the grain of the join key before any join, so a
patient or visit with many rows never multiplies rows across a join, and the
partial (map-side) aggregation collapses hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import functions as R
from carelake.operators.staging import run_timestamp


def patient_visit_rollup(visits: DataFrame) -> DataFrame:
    """Per patient: visit count, distinct visit days, first and last date, mean
    duration, cost and coverage sums, emergency and follow-up-required counts."""
    return visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("visit_date").alias("unique_visit_days"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
        F.avg("duration_minutes").alias("avg_visit_duration"),
        F.sum("visit_cost").alias("total_visit_costs"),
        F.sum("insurance_coverage").alias("total_insurance_coverage"),
        F.count_if(F.col("visit_type") == "Emergency").alias("emergency_visits"),
        F.count_if(F.col("follow_up_required")).alias("visits_requiring_followup"),
    )


def patient_lab_rollup(labs: DataFrame, level_column: str = "test_category") -> DataFrame:
    """Per patient: test count, abnormal count, 'High' and 'Low' counts, last
    test date and distinct test types.

    The High/Low counts read ``test_category`` as the staged marts always
    have; pass ``level_column='result_category'`` to count interpreted levels.
    """
    level = F.col(level_column)
    return labs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_lab_tests"),
        F.count_if(F.col("is_abnormal")).alias("abnormal_results"),
        F.count_if(level == "High").alias("high_results"),
        F.count_if(level == "Low").alias("low_results"),
        F.max("test_date").alias("last_lab_test_date"),
        F.count_distinct("test_type").alias("unique_test_types"),
    )


def patient_summary(patients: DataFrame, visits: DataFrame, labs: DataFrame) -> DataFrame:
    """One row per staged patient row with its visit and lab rollups.

    Without visits, ``total_visits`` and ``unique_visit_days`` are 0 while the
    other visit figures stay NULL; without labs the lab counts are 0 and the
    last test date NULL. Both rollups come out of their aggregation already
    hash-partitioned by ``patient_id``, so the two left joins shuffle only the
    patient rows.
    """
    v = patient_visit_rollup(visits)
    lab = patient_lab_rollup(labs)
    zero = F.lit(0).cast("bigint")
    joined = patients.join(v, "patient_id", "left").join(lab, "patient_id", "left")
    total_visits = F.coalesce(F.col("total_visits"), zero)
    total_labs = F.coalesce(F.col("total_lab_tests"), zero)
    abnormal = F.coalesce(F.col("abnormal_results"), zero)
    return joined.select(
        "patient_id",
        "first_name",
        "last_name",
        "age",
        "age_group",
        "gender",
        "blood_type",
        "insurance_provider",
        "city",
        "state",
        "has_valid_email",
        "has_valid_phone",
        total_visits.alias("total_visits"),
        F.coalesce(F.col("unique_visit_days"), zero).alias("unique_visit_days"),
        "first_visit_date",
        "last_visit_date",
        "avg_visit_duration",
        "total_visit_costs",
        "total_insurance_coverage",
        "emergency_visits",
        "visits_requiring_followup",
        total_labs.alias("total_lab_tests"),
        abnormal.alias("abnormal_results"),
        F.coalesce(F.col("high_results"), zero).alias("high_results"),
        F.coalesce(F.col("low_results"), zero).alias("low_results"),
        "last_lab_test_date",
        F.coalesce(F.col("unique_test_types"), zero).alias("unique_test_types"),
        R.utilization_category(total_visits).alias("utilization_category"),
        R.lab_status(abnormal, total_labs).alias("lab_status"),
        "created_date",
        "updated_date",
    )


def department_visit_sums() -> dict[str, Column]:
    """The volumes and money sums of a group of visits that can be added up over groups."""
    return {
        "total_visits": F.count(F.lit(1)),
        "total_revenue": F.sum("visit_cost"),
        "total_insurance_payments": F.sum("insurance_coverage"),
        "total_patient_payments": F.sum("patient_payment"),
        "emergency_visits": F.count_if(F.col("visit_type") == "Emergency"),
        "followup_visits": F.count_if(F.col("follow_up_required")),
        "completed_visits": F.count_if(F.col("visit_status") == "Completed"),
        "cancelled_visits": F.count_if(F.col("visit_status") == "Cancelled"),
    }


def department_visit_rollup(visits: DataFrame) -> DataFrame:
    """Per department (NULL is a group): volumes, distinct patients and doctors,
    mean duration, money sums and status counts."""
    return visits.groupBy("department").agg(
        *(value.alias(name) for name, value in department_visit_sums().items()),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_distinct("doctor_name").alias("unique_doctors"),
        F.avg("duration_minutes").alias("avg_visit_duration"),
    )


def visit_lab_facts(visits: DataFrame, labs: DataFrame, extra_keys: tuple | list = ()) -> DataFrame:
    """Lab facts attached to visit departments through ``visit_id``.

    Equivalent to joining every visit row to every lab row of the same
    ``visit_id`` (a repeated visit repeats its labs), but both sides are first
    reduced to their join grain: labs to (visit_id, test_type) sums, visits to
    (visit_id, department) row counts. The join then pairs a few rows per
    visit, and a visit id repeated thousands of times costs one row.
    ``extra_keys`` are further visit columns (such as a month) carried to the
    output. Output: visit_id, department, extra keys, test_type,
    copies-weighted ``lab_tests``,
    ``abnormal``, ``numeric_sum``, ``numeric_count``, ``qc_passed``, ``retests``.
    """
    lab_facts = (
        labs.where(F.col("visit_id").isNotNull())
        .groupBy("visit_id", "test_type")
        .agg(
            F.count(F.lit(1)).alias("lab_tests"),
            F.count_if(F.col("is_abnormal")).alias("abnormal"),
            F.sum(F.when(F.col("test_type") == "Numeric", F.col("numeric_result_value"))).alias("numeric_sum"),
            F.count(F.when(F.col("test_type") == "Numeric", F.col("numeric_result_value"))).alias("numeric_count"),
            F.count_if(F.col("quality_control_passed")).alias("qc_passed"),
            F.count_if(F.col("retest_required")).alias("retests"),
        )
    )
    keys = ["department", *extra_keys]
    visit_copies = visits.groupBy("visit_id", *keys).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    return visit_copies.join(lab_facts, "visit_id").select(
        "visit_id",
        *keys,
        "test_type",
        (c * F.col("lab_tests")).alias("lab_tests"),
        (c * F.col("abnormal")).alias("abnormal"),
        (c * F.col("numeric_sum")).alias("numeric_sum"),
        (c * F.col("numeric_count")).alias("numeric_count"),
        (c * F.col("qc_passed")).alias("qc_passed"),
        (c * F.col("retests")).alias("retests"),
    )


def lab_rollup(facts: DataFrame) -> DataFrame:
    """Per department over lab facts by test type: lab tests, abnormal tests,
    distinct test types and the mean numeric result."""
    return facts.groupBy("department").agg(
        F.sum("lab_tests").alias("total_lab_tests"),
        F.sum("abnormal").alias("abnormal_tests"),
        F.count_distinct("test_type").alias("unique_test_types"),
        (F.sum("numeric_sum") / F.sum("numeric_count")).alias("avg_numeric_result"),
    )


def department_lab_rollup(visits: DataFrame, labs: DataFrame) -> DataFrame:
    """The lab figures of each department over visits joined to labs on ``visit_id``."""
    return lab_rollup(visit_lab_facts(visits, labs))


def department_metrics(visits: DataFrame, labs: DataFrame, run_ts) -> DataFrame:
    """One row per department value of the staged visits (NULL is one row).

    Lab figures reach a department only through its visits' ids; the NULL
    department never matches the lab rollup and so gets 0 tests. Rates are
    rounded to 2 places; the categories read the unrounded figures.
    """
    return department_mart(department_visit_rollup(visits), department_lab_rollup(visits, labs), run_ts)


def department_mart(dv: DataFrame, dl: DataFrame, run_ts) -> DataFrame:
    """The department mart from the visit and lab figures of each department."""
    zero = F.lit(0).cast("bigint")
    total = F.col("total_visits")
    return dv.join(dl, "department", "left").select(
        "department",
        "total_visits",
        "unique_patients",
        "unique_doctors",
        "avg_visit_duration",
        "total_revenue",
        "total_insurance_payments",
        "total_patient_payments",
        "emergency_visits",
        "followup_visits",
        "completed_visits",
        "cancelled_visits",
        F.coalesce(F.col("total_lab_tests"), zero).alias("total_lab_tests"),
        F.coalesce(F.col("abnormal_tests"), zero).alias("abnormal_tests"),
        F.coalesce(F.col("unique_test_types"), zero).alias("unique_test_types"),
        "avg_numeric_result",
        R.safe_ratio("total_revenue", total).alias("avg_revenue_per_visit"),
        R.safe_ratio("avg_visit_duration", F.lit(60.0)).alias("avg_visit_duration_hours"),
        R.percentage("emergency_visits", total).alias("emergency_visit_percentage"),
        R.percentage("followup_visits", total).alias("followup_visit_percentage"),
        R.percentage("completed_visits", total).alias("completion_rate"),
        R.efficiency_category("avg_visit_duration").alias("efficiency_category"),
        R.emergency_category("emergency_visits", total).alias("emergency_category"),
        run_timestamp(run_ts).alias("created_date"),
    )


def monthly_trends(visits: DataFrame) -> DataFrame:
    """Visits, mean duration and revenue per department and calendar month.

    Months without visits are absent; ``month`` is the first day of the month.
    """
    return visits.groupBy("department", R.date_bucket("visit_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("monthly_visits"),
        F.avg("duration_minutes").alias("avg_monthly_duration"),
        F.sum("visit_cost").alias("monthly_revenue"),
    )


def compare_departments(prod: DataFrame, dev: DataFrame) -> DataFrame:
    """How each department's metrics differ between two environments.

    ``change`` is 'added' (only in ``dev``), 'removed' (only in ``prod``), 'changed' if
    any count differs, else 'same'. A NULL department matches the other's.
    """
    counts = F.struct(*[f.name for f in prod.schema.fields if f.dataType.typeName() == "long"])
    sides = prod.select("department", F.lit("prod").alias("side"), counts.alias("counts"), "total_revenue").unionByName(
        dev.select("department", F.lit("dev").alias("side"), counts.alias("counts"), "total_revenue"))
    of = {side: F.max(F.when(F.col("side") == side, F.struct("counts", "total_revenue"))).alias(side) for side in ("prod", "dev")}
    both = sides.groupBy("department").agg(*of.values())
    change = (
        F.when(F.col("prod").isNull(), "added").when(F.col("dev").isNull(), "removed")
        .when(F.col("prod.counts").eqNullSafe(F.col("dev.counts")), "same").otherwise("changed")
    )
    return both.select(
        "department", change.alias("change"), F.col("prod.counts.total_visits").alias("prod_visits"), F.col("dev.counts.total_visits").alias("dev_visits"),
        F.col("prod.total_revenue").alias("prod_revenue"), F.col("dev.total_revenue").alias("dev_revenue"))
