"""Report jobs over a folder of raw tables (staged and marts built lazily)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import dashboard, episodes, followups, inpatients, lab_series, marts, quality, reports
from carelake.plans.inputs import Clock, staged_labs, staged_patients, staged_visits
from carelake.sources.raw import read_raw


def _summary(spark, root, clock):
    return marts.patient_summary(
        staged_patients(spark, root, clock), staged_visits(spark, root, clock), staged_labs(spark, root, clock)
    )


def _metrics(spark, root, clock):
    return marts.department_metrics(staged_visits(spark, root, clock), staged_labs(spark, root, clock), clock.run_ts)


def visit_cost_labels_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Dollar labels for visit cost, coverage and patient payment."""
    return reports.visit_cost_labels(staged_visits(spark, root, clock))


def followup_lead_days_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Signed days from each visit to its follow-up date."""
    return reports.followup_lead_days(staged_visits(spark, root, clock))


def quarterly_department_visits_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Visits and revenue per department and quarter."""
    return reports.quarterly_department_visits(staged_visits(spark, root, clock))


def patient_abnormal_percentage_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Abnormal share of each patient's lab tests."""
    return reports.patient_abnormal_percentage(_summary(spark, root, clock))


def monthly_trend_changes_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Month-over-month change in visits and revenue per department."""
    return reports.monthly_trend_changes(marts.monthly_trends(staged_visits(spark, root, clock)))


def abnormal_rate_by_test_month_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Abnormal percentage per test name and month."""
    return reports.abnormal_rate_by_test_month(staged_labs(spark, root, clock))


def care_episodes_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Episodes of care separated by gaps of more than 30 days."""
    return episodes.care_episodes(staged_visits(spark, root, clock), gap_days=30)


def duplicate_patient_candidates_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Distinct patient ids sharing cleaned name and birth date."""
    return reports.duplicate_patient_candidates(staged_patients(spark, root, clock))


def doctor_workload_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Visits, patients and mean duration per doctor and department."""
    return reports.doctor_workload(staged_visits(spark, root, clock))


def approx_department_uniques_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Sketch-based distinct patients and doctors per department."""
    return reports.approx_department_uniques(staged_visits(spark, root, clock))


def high_risk_patients_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """High utilizers with more than two emergency visits."""
    return reports.high_risk_patients(_summary(spark, root, clock))


def age_distribution_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Histogram of staged patient ages in one-year buckets."""
    return reports.age_distribution(staged_patients(spark, root, clock), width=1)


def gender_distribution_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Staged patients per recorded gender value."""
    return reports.gender_distribution(staged_patients(spark, root, clock))


def insurance_distribution_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Staged patients per insurance provider value."""
    return reports.insurance_distribution(staged_patients(spark, root, clock))


def patients_by_department_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Visit records and distinct patients per department."""
    return reports.patients_by_department(staged_visits(spark, root, clock))


def department_scorecard_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Performance tiles per department from the department mart."""
    return reports.department_scorecard(_metrics(spark, root, clock))


def length_of_stay_by_department_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Mean length of stay in days per department."""
    return reports.length_of_stay_by_department(staged_visits(spark, root, clock))


def satisfaction_by_department_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Mean satisfaction score per department from linked surveys."""
    return reports.satisfaction(staged_visits(spark, root, clock), read_raw(spark, root, "visit_surveys"), by="department")


def satisfaction_by_month_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Mean satisfaction score per month of the visit."""
    return reports.satisfaction(staged_visits(spark, root, clock), read_raw(spark, root, "visit_surveys"), by="month")


def abnormal_by_test_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Abnormal results per test name."""
    return reports.abnormal_by_test(staged_labs(spark, root, clock))


def lab_results_trend_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Lab results per test date."""
    return reports.lab_results_trend(staged_labs(spark, root, clock))


def efficient_departments_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Efficient departments ranked by completion rate."""
    return reports.efficient_departments(_metrics(spark, root, clock))


def length_of_stay_by_insurance_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Mean length of stay per insurance provider, longest first."""
    return reports.length_of_stay_by_insurance(staged_patients(spark, root, clock), staged_visits(spark, root, clock))


def critical_lab_values_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Numeric results far beyond their reference range."""
    return reports.critical_lab_values(staged_labs(spark, root, clock), factor=0.5)


def executive_summary_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Headline patients, visits and mean length of stay."""
    return reports.executive_summary(staged_patients(spark, root, clock), staged_visits(spark, root, clock))


def emergency_visits_on_day_job(spark: SparkSession, root: str, clock: Clock = Clock(), day="2024-06-14") -> DataFrame:
    """Emergency visits on one chosen day."""
    return reports.emergency_visits_on_day(staged_visits(spark, root, clock), day)


def pending_lab_results_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Staged lab results still waiting for a value."""
    return reports.pending_lab_results(staged_labs(spark, root, clock))


def department_utilization_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Each department's share of all visits."""
    return reports.department_utilization(_metrics(spark, root, clock))


def patient_flow_by_hour_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Visits per hour of the day."""
    return reports.patient_flow_by_hour(staged_visits(spark, root, clock))


def readmission_flags_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Completed visits followed by another within 30 days."""
    return episodes.readmission_flags(staged_visits(spark, root, clock), days=30)


def readmission_rate_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Per-department 30-day return rate of completed visits."""
    return episodes.readmission_rate(episodes.readmission_flags(staged_visits(spark, root, clock), days=30))


def utilization_patterns_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Patients, visits and cost per utilization category."""
    return reports.utilization_patterns(_summary(spark, root, clock))


def financial_summary_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Revenue and payments per insurance provider."""
    return reports.financial_summary(staged_patients(spark, root, clock), staged_visits(spark, root, clock))


def quality_indicators_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Follow-up compliance and lab QC figures per department and month."""
    return reports.followup_and_lab_quality(staged_visits(spark, root, clock), staged_labs(spark, root, clock))


def lab_visit_consistency_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Lab results that disagree with their visit."""
    return episodes.lab_visit_consistency(staged_visits(spark, root, clock), staged_labs(spark, root, clock))


def invalid_ages_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Staged patients with an impossible age."""
    return quality.invalid_ages(staged_patients(spark, root, clock))


def rule_violations_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Staged visits breaking money, duration and follow-up rules."""
    return quality.rule_violations(staged_visits(spark, root, clock))


def patient_phone_rules_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Both phone validity rules side by side with the normalised phone."""
    return reports.phone_rules(staged_patients(spark, root, clock))


def no_show_rate_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """No-show and cancellation figures per department and month."""
    return reports.no_show_rate(staged_visits(spark, root, clock))


def survey_channel_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Survey response and scores per channel and month."""
    return reports.survey_channel_summary(read_raw(spark, root, "visit_surveys"))


def payer_mix_by_department_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Revenue share of each insurance provider within each department."""
    return reports.payer_mix_by_department(staged_patients(spark, root, clock), staged_visits(spark, root, clock))


def survey_coverage_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Share of completed visits that received a survey, per department and month."""
    return reports.survey_coverage(staged_visits(spark, root, clock), read_raw(spark, root, "visit_surveys"))


def lab_retest_outcomes_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Per test: needed retests, those done, and how often the result category changed."""
    return lab_series.retest_outcomes(staged_labs(spark, root, clock))


def patient_lab_trends_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """First and latest value and yearly trend of each patient's numeric results."""
    return lab_series.lab_trends(staged_labs(spark, root, clock))


def diagnosis_comorbidity_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Diagnoses that occur in the same patients, with their lift over chance."""
    return dashboard.diagnosis_comorbidity(staged_visits(spark, root, clock))


def operations_dashboard_job(spark: SparkSession, root: str, clock: Clock = Clock(), start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """All tiles of the operations dashboard for a date range."""
    return dashboard.operations_dashboard(staged_visits(spark, root, clock), staged_labs(spark, root, clock), start, end)


def dashboards_in_range_job(spark: SparkSession, root: str, clock: Clock = Clock(), start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """The charts of the other dashboards for a date range."""
    return dashboard.dashboards_in_range(staged_visits(spark, root, clock), staged_labs(spark, root, clock), read_raw(spark, root, "visit_surveys"), start, end)


def bed_census_job(spark: SparkSession, root: str) -> DataFrame:
    """Occupied beds, admissions and discharges per department and day."""
    return inpatients.bed_census(read_raw(spark, root, "admissions"))


def inpatient_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Discharges, mean length of stay and readmissions per department."""
    return inpatients.inpatient_report(read_raw(spark, root, "admissions"))


def insurance_type_report_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Patients, visits, revenue and stays per type of insurance at the time."""
    return inpatients.insurance_type_report(staged_visits(spark, root, clock), read_raw(spark, root, "admissions"), read_raw(spark, root, "insurance_periods"))


def lab_turnaround_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Hours from test to final report per laboratory and test."""
    return followups.lab_turnaround(staged_labs(spark, root, clock), read_raw(spark, root, "lab_reports"))


def missed_followups_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Patients whose follow-up is overdue."""
    return followups.missed_followups(staged_visits(spark, root, clock), clock.as_of)
