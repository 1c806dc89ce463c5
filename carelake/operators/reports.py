"""Report queries behind the dashboard tiles.

Each report reads staged tables or marts. Group-bys aggregate partially on
the map side, so a hot department or patient collapses to one row per task
before the shuffle. Reports that pair two tables first reduce each side to
the join key's grain (see ``marts.visit_lab_facts``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import functions as R
from carelake.operators.marts import visit_lab_facts
from carelake.operators.ranking import number_rows

MINUTES_PER_DAY = 1440.0


def _day(d) -> F.Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


# Visit-level reports -----------------------------------------------------------


def visit_cost_labels(visits: DataFrame) -> DataFrame:
    """Display labels for each visit's cost, coverage and patient payment."""
    return visits.select(
        "visit_id",
        R.format_currency("visit_cost").alias("visit_cost_label"),
        R.format_currency("insurance_coverage").alias("coverage_label"),
        R.format_currency("patient_payment").alias("payment_label"),
    )


def followup_lead_days(visits: DataFrame) -> DataFrame:
    """Signed days from each visit to its follow-up date (visits with a follow-up date)."""
    return visits.where(F.col("follow_up_date").isNotNull()).select(
        "visit_id",
        "department",
        "visit_date",
        "follow_up_date",
        R.days_between("visit_date", "follow_up_date").alias("lead_days"),
    )


def quarterly_department_visits(visits: DataFrame) -> DataFrame:
    """Visits and revenue per department and quarter label ('Q3 2021')."""
    return visits.groupBy("department", R.quarter_label("visit_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("visit_cost").alias("revenue")
    )


def doctor_workload(visits: DataFrame) -> DataFrame:
    """Visits, distinct patients, completed visits and mean duration per doctor and department."""
    return visits.groupBy("doctor_name", "department").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("visit_status") == "Completed").alias("completed_visits"),
        F.avg("duration_minutes").alias("avg_visit_duration"),
    )


def approx_department_uniques(visits: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Visit count and HyperLogLog++ estimates of distinct patients and doctors per department.

    The sketch keeps a fixed-size state per department however many visits it
    has, so the estimate needs no per-value shuffle. With the default 1%
    relative standard error, estimates stay well inside 5% of the exact count.
    """
    return visits.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.approx_count_distinct("patient_id", relative_error).cast("double").alias("approx_unique_patients"),
        F.approx_count_distinct("doctor_name", relative_error).cast("double").alias("approx_unique_doctors"),
    )


def patients_by_department(visits: DataFrame) -> DataFrame:
    """Visit records and distinct patients per department."""
    return visits.groupBy("department").agg(
        F.count(F.lit(1)).alias("visit_records"), F.count_distinct("patient_id").alias("patients")
    )


def length_of_stay_by_department(visits: DataFrame) -> DataFrame:
    """Mean length of stay in days per department; a stay is a visit's duration."""
    return visits.groupBy("department").agg(
        F.count(F.lit(1)).alias("visits"),
        (F.avg("duration_minutes") / MINUTES_PER_DAY).alias("avg_length_of_stay_days"),
    )


def emergency_visits_on_day(visits: DataFrame, day="2024-06-14") -> DataFrame:
    """Number of visits typed exactly 'Emergency' on one day (0 if none); one row."""
    d = _day(day)
    return (
        visits.where(F.col("visit_date") == d)
        .agg(F.count_if(F.col("visit_type") == "Emergency").alias("emergency_visits"))
        .select(d.alias("visit_date"), "emergency_visits")
    )


def patient_flow_by_hour(visits: DataFrame) -> DataFrame:
    """Visits per hour of the day, skipping visits with an unknown time."""
    return (
        visits.where(F.col("visit_datetime").isNotNull())
        .groupBy(F.hour("visit_datetime").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def followup_and_lab_quality(visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Per department and month: follow-up compliance, lab QC pass rate and retest rate.

    Visit figures and lab-pair figures are computed apart and combined by one
    union-and-aggregate, which keeps the NULL department as its own group
    without a null-safe join.
    """
    month = R.date_bucket("visit_date", "month")
    zero = F.lit(0).cast("bigint")
    visit_part = visits.select(
        "department",
        month.alias("month"),
        F.when(F.col("follow_up_required"), 1).otherwise(0).cast("bigint").alias("required_followups"),
        F.when(F.col("follow_up_required") & F.col("follow_up_date").isNotNull(), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("scheduled_followups"),
        zero.alias("lab_tests"),
        zero.alias("qc_passed"),
        zero.alias("retests"),
    )
    lab_part = visit_lab_facts(visits.withColumn("month", month), labs, extra_keys=["month"]).select(
        "department",
        "month",
        zero.alias("required_followups"),
        zero.alias("scheduled_followups"),
        "lab_tests",
        "qc_passed",
        "retests",
    )
    totals = (
        visit_part.unionByName(lab_part)
        .groupBy("department", "month")
        .agg(*[F.sum(c).alias(c) for c in ["required_followups", "scheduled_followups", "lab_tests", "qc_passed", "retests"]])
    )
    return totals.select(
        "department",
        "month",
        "required_followups",
        "scheduled_followups",
        R.percentage("scheduled_followups", "required_followups").alias("followup_compliance"),
        "lab_tests",
        "qc_passed",
        "retests",
        R.percentage("qc_passed", "lab_tests").alias("qc_pass_rate"),
        R.percentage("retests", "lab_tests").alias("retest_rate"),
    )


# Lab-level reports ---------------------------------------------------------------


def abnormal_rate_by_test_month(labs: DataFrame) -> DataFrame:
    """Results, assessed results, abnormal results and abnormal percentage per test and month."""
    return (
        labs.groupBy("test_name", R.date_bucket("test_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count("is_abnormal").alias("assessed"),
            F.count_if(F.col("is_abnormal")).alias("abnormal"),
        )
        .withColumn("abnormal_percentage", R.percentage("abnormal", "results"))
    )


def abnormal_by_test(labs: DataFrame) -> DataFrame:
    """Abnormal results per test name (tests with at least one)."""
    return (
        labs.where(F.col("is_abnormal"))
        .groupBy("test_name")
        .agg(F.count(F.lit(1)).alias("abnormal_results"))
    )


def lab_results_trend(labs: DataFrame) -> DataFrame:
    """Results per test date."""
    return labs.groupBy("test_date").agg(F.count(F.lit(1)).alias("results"))


def is_critical(factor: float = 0.5) -> F.Column:
    """True for a numeric result beyond a reference bound by more than ``factor`` range widths."""
    v, lo, hi = F.col("numeric_result_value"), F.col("reference_range_min"), F.col("reference_range_max")
    w = hi - lo
    return v.isNotNull() & lo.isNotNull() & hi.isNotNull() & (w >= 0) & ((v > hi + w * factor) | (v < lo - w * factor))


def critical_lab_values(labs: DataFrame, factor: float = 0.5) -> DataFrame:
    """Numeric results beyond a reference bound by more than ``factor`` range widths.

    A screening heuristic, not a clinical threshold: with w = max - min, a
    value above max + factor*w or below min - factor*w. Rows with a missing
    bound or an inverted range (w < 0) are skipped.
    """
    return labs.where(is_critical(factor)).select(
        "lab_result_id", "patient_id", "test_name", "numeric_result_value", "reference_range_min", "reference_range_max"
    )


def pending_lab_results(labs: DataFrame) -> DataFrame:
    """Number of results still without a value (NULL; an empty string is a value); one row."""
    return labs.agg(F.count_if(F.col("result_value").isNull()).alias("pending_results"))


# Patient-level reports -------------------------------------------------------------


def age_distribution(patients: DataFrame, width: int = 1) -> DataFrame:
    """Histogram of known ages in buckets of ``width`` years (negative ages included)."""
    bucket = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        patients.where(F.col("age").isNotNull())
        .groupBy(bucket.alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def gender_distribution(patients: DataFrame) -> DataFrame:
    """Patients per recorded gender value (exact text; NULL is one row)."""
    return patients.groupBy("gender").agg(F.count(F.lit(1)).alias("patients"))


def insurance_distribution(patients: DataFrame) -> DataFrame:
    """Patients per recorded insurance provider value (exact text; NULL is one row)."""
    return patients.groupBy("insurance_provider").agg(F.count(F.lit(1)).alias("patients"))


def phone_rules(patients: DataFrame) -> DataFrame:
    """Staging's and the shared rule's result for each phone, with the normalised phone.

    Both rules count characters, not digits: staging strips '-' and ' ',
    the shared rule strips '(', ')' and '-'.
    """
    return patients.select(
        "patient_id",
        "phone",
        R.normalize_phone("phone").alias("normalized_phone"),
        R.has_valid_phone("phone").alias("staging_rule"),
        R.is_valid_phone("phone").alias("macro_rule"),
    )


def duplicate_patient_candidates(patients: DataFrame) -> DataFrame:
    """Cleaned name and birth date shared by two or more distinct patient ids."""
    keys = ["first_name", "last_name", "date_of_birth"]
    return (
        patients.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("patient_id").alias("distinct_ids"), F.count(F.lit(1)).alias("records"))
        .where(F.col("distinct_ids") >= 2)
    )


def executive_summary(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """One row: distinct patients, visit rows and mean length of stay in days.

    The patient count is a scalar subquery, so the two global aggregates run
    as separate jobs and meet in one projected row without any join.
    """
    total_patients = patients.select(F.count_distinct("patient_id")).scalar()
    return visits.agg(
        F.count(F.lit(1)).alias("total_visits"),
        (F.avg("duration_minutes") / MINUTES_PER_DAY).alias("avg_length_of_stay_days"),
    ).select(total_patients.alias("total_patients"), "total_visits", "avg_length_of_stay_days")


def _visits_per_patient(visits: DataFrame) -> DataFrame:
    return visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("duration_minutes").alias("duration_sum"),
        F.count("duration_minutes").alias("duration_count"),
        F.sum("visit_cost").alias("revenue"),
        F.sum("insurance_coverage").alias("insurance_payments"),
        F.sum("patient_payment").alias("patient_payments"),
    )


def visits_by_insurance(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit figures per insurance provider over (visit, patient row) pairs on ``patient_id``.

    Visits are summed per patient and patient rows counted per (patient,
    provider) before the join, so a patient with thousands of visits is one
    row on each side; the pair weights multiply back in.
    """
    copies = patients.groupBy("patient_id", "insurance_provider").agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    return (
        copies.join(_visits_per_patient(visits), "patient_id")
        .groupBy("insurance_provider")
        .agg(
            F.sum(c * F.col("visits")).alias("visits"),
            F.sum(c * F.col("duration_sum")).alias("duration_sum"),
            F.sum(c * F.col("duration_count")).alias("duration_count"),
            F.sum(c * F.col("revenue")).alias("total_revenue"),
            F.sum(c * F.col("insurance_payments")).alias("insurance_payments"),
            F.sum(c * F.col("patient_payments")).alias("patient_payments"),
        )
    )


def length_of_stay_by_insurance(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Mean length of stay in days per insurance provider, longest first, with positions."""
    per_provider = visits_by_insurance(patients, visits).select(
        "insurance_provider",
        "visits",
        (F.try_divide(F.col("duration_sum").cast("double"), F.col("duration_count").cast("double")) / MINUTES_PER_DAY).alias(
            "avg_length_of_stay_days"
        ),
    )
    order = [F.col("avg_length_of_stay_days").desc_nulls_last(), F.col("insurance_provider").asc_nulls_last()]
    return number_rows(per_provider, order).select("position", "insurance_provider", "visits", "avg_length_of_stay_days")


def financial_summary(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Revenue, insurer payments, patient payments and covered percentage per insurance provider."""
    return visits_by_insurance(patients, visits).select(
        "insurance_provider",
        "visits",
        "total_revenue",
        "insurance_payments",
        "patient_payments",
        R.percentage("insurance_payments", "total_revenue").alias("covered_percentage"),
    )


def satisfaction(visits: DataFrame, surveys: DataFrame, by: str = "department") -> DataFrame:
    """Survey counts and mean satisfaction score per department or visit month.

    Each survey with a visit id pairs with every staged visit of that id.
    Surveys are summed per visit and visits counted per (visit, group) before
    the join; unmatched surveys drop out.
    """
    if by == "department":
        group = F.col("department")
    elif by == "month":
        group = R.date_bucket("visit_date", "month")
    else:
        raise ValueError("by must be 'department' or 'month'")
    per_visit = (
        surveys.where(F.col("visit_id").isNotNull())
        .groupBy("visit_id")
        .agg(
            F.count(F.lit(1)).alias("surveys"),
            F.count("satisfaction_score").alias("scored"),
            F.sum("satisfaction_score").alias("score_sum"),
        )
    )
    copies = visits.groupBy("visit_id", group.alias(by)).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    return (
        copies.join(per_visit, "visit_id")
        .groupBy(by)
        .agg(
            F.sum(c * F.col("surveys")).alias("surveys"),
            F.sum(c * F.col("scored")).alias("scored"),
            F.sum(c * F.col("score_sum")).alias("score_sum"),
        )
        .select(
            by,
            "surveys",
            "scored",
            F.try_divide(F.col("score_sum"), F.col("scored").cast("double")).alias("avg_satisfaction"),
        )
    )


# Mart-level reports ------------------------------------------------------------------


def high_risk_patients(summary: DataFrame) -> DataFrame:
    """High utilizers with more than two emergency visits."""
    return summary.where(
        (F.col("utilization_category") == "High Utilizer") & (F.col("emergency_visits") > 2)
    ).select(
        "patient_id",
        "first_name",
        "last_name",
        "age",
        "insurance_provider",
        "total_visits",
        "emergency_visits",
        "visits_requiring_followup",
        "total_visit_costs",
    )


def patient_abnormal_percentage(summary: DataFrame) -> DataFrame:
    """Share of each patient's lab tests that were abnormal; 0 when untested."""
    return summary.select(
        "patient_id",
        "total_lab_tests",
        "abnormal_results",
        R.abnormal_percentage("abnormal_results", "total_lab_tests").alias("abnormal_percentage"),
    )


def utilization_patterns(summary: DataFrame) -> DataFrame:
    """Patients, visits and visit cost per utilization category."""
    return summary.groupBy("utilization_category").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("total_visits").alias("total_visits"),
        F.sum("total_visit_costs").alias("total_visit_costs"),
    )


def department_scorecard(metrics: DataFrame) -> DataFrame:
    """Completion rate, volume, duration, revenue per visit and categories per department."""
    return metrics.select(
        "department",
        "total_visits",
        "completion_rate",
        "avg_visit_duration",
        "avg_revenue_per_visit",
        "efficiency_category",
        "emergency_category",
    )


def efficient_departments(metrics: DataFrame) -> DataFrame:
    """'Efficient' departments ranked by completion rate, highest first."""
    efficient = metrics.where(F.col("efficiency_category") == "Efficient").select(
        "department", "completion_rate", "avg_visit_duration", "total_visits"
    )
    order = [F.col("completion_rate").desc_nulls_last(), F.col("department").asc_nulls_last()]
    return number_rows(efficient, order)


def department_utilization(metrics: DataFrame) -> DataFrame:
    """Each department's percentage of all visits (the NULL department included)."""
    all_visits = metrics.select(F.sum("total_visits")).scalar()
    return metrics.select(
        "department",
        "total_visits",
        R.percentage("total_visits", all_visits).alias("visit_share_percentage"),
    )


def monthly_trend_changes(trends: DataFrame) -> DataFrame:
    """Month-over-month change in visits and revenue per department.

    The previous figures come from the same department's row for the
    calendar month just before; a gap month gives NULL. The window runs over
    the already aggregated trends, so a department holds at most one row per
    month however many visits it has.
    """
    w = Window.partitionBy("department").orderBy("month")
    prev_month = F.lag("month").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    with_prev = trends.select(
        "department",
        "month",
        "monthly_visits",
        "monthly_revenue",
        F.when(adjacent, F.lag("monthly_visits").over(w)).alias("previous_visits"),
        F.when(adjacent, F.lag("monthly_revenue").over(w)).alias("previous_revenue"),
    )
    return with_prev.select(
        "department",
        "month",
        "monthly_visits",
        "previous_visits",
        (F.col("monthly_visits") - F.col("previous_visits")).alias("visit_change"),
        "monthly_revenue",
        "previous_revenue",
        (F.col("monthly_revenue") - F.col("previous_revenue")).alias("revenue_change"),
    )


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose ``column`` lies between ``start`` and ``end`` inclusive.

    On a table stored partitioned by ``column`` this prunes whole partition
    folders before any file is opened.
    """
    return df.where(F.col(column).between(_day(start), _day(end)))


def no_show_rate(visits: DataFrame) -> DataFrame:
    """Per department and visit month: visits, no-shows, cancellations and the no-show percentage.

    Statuses match exactly ('No-Show', 'Cancelled'); the NULL department is a group.
    """
    return (
        visits.groupBy("department", R.date_bucket("visit_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("visit_status") == "No-Show").alias("no_shows"),
            F.count_if(F.col("visit_status") == "Cancelled").alias("cancellations"),
        )
        .withColumn("no_show_rate", R.percentage("no_shows", "visits"))
    )


def survey_channel_summary(surveys: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Per survey channel (lower-cased, trimmed; NULL is a group) and UTC month of submission.

    surveys, scored (score present), avg_satisfaction over present scores
    (out-of-scale scores count as given), out_of_scale (score outside
    ``low``..``high``) and commented (comment with any non-space character).
    """
    channel = R.trim_unicode(F.lower(F.col("channel")))
    month = F.trunc(R.utc_date("submitted_at"), "month")
    score = F.col("satisfaction_score")
    return surveys.groupBy(channel.alias("channel"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count(score).alias("scored"),
        F.avg(score).alias("avg_satisfaction"),
        F.count_if(~score.between(low, high)).alias("out_of_scale"),
        F.count_if(F.length(R.trim_unicode(F.col("comments"))) > 0).alias("commented"),
    )


def payer_mix_by_department(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Per department and insurance provider: visits, revenue and the provider's share of the department's revenue.

    Visits pair with every staged patient row of their patient id (as in the
    insurance reports). Visits are summed per (patient, department) and
    patient rows counted per (patient, provider) before the join; the
    department total is a window over the already aggregated
    (department, provider) rows, one row per provider.
    """
    per_patient = visits.groupBy("patient_id", "department").agg(
        F.count(F.lit(1)).alias("n"), F.sum("visit_cost").alias("cost")
    )
    copies = patients.groupBy("patient_id", "insurance_provider").agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    mix = (
        per_patient.join(copies, "patient_id")
        .groupBy("department", "insurance_provider")
        .agg(F.sum(c * F.col("n")).alias("visits"), F.sum(c * F.col("cost")).alias("revenue"))
    )
    department_revenue = F.sum("revenue").over(Window.partitionBy("department"))
    return mix.select(
        "department",
        "insurance_provider",
        "visits",
        "revenue",
        R.percentage(F.col("revenue"), department_revenue).alias("revenue_share"),
    )


def survey_coverage(visits: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per department and visit month: completed visits, those with at least one survey, and the share.

    Surveyed visit ids are reduced to distinct ids before they meet the
    visits, so a visit with many surveys counts once and never multiplies
    visit rows.
    """
    surveyed = surveys.where(F.col("visit_id").isNotNull()).select("visit_id").distinct().withColumn("_surveyed", F.lit(True))
    completed = visits.where(F.col("visit_status") == "Completed")
    return (
        completed.join(surveyed, "visit_id", "left")
        .groupBy("department", R.date_bucket("visit_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("completed_visits"),
            F.count_if(F.coalesce(F.col("_surveyed"), F.lit(False))).alias("surveyed_visits"),
        )
        .withColumn("coverage_percentage", R.percentage("surveyed_visits", "completed_visits"))
    )
