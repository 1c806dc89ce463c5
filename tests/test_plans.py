"""Shape of the physical plans: JVM-only expressions, pushdown, pruning, no needless shuffles."""

import importlib
import inspect

import pytest
from carelake.operators.erasure import remaining_rows
from carelake.operators.quality import CLINICAL_CHECKS, count_distinct_rows, quality_report
from carelake.plans import model_jobs
from carelake.plans.inputs import staged_labs, staged_patients, staged_visits
from carelake.plans.mart_jobs import department_metrics, patient_summary
from carelake.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_MODULES = ["carelake.plans.mart_jobs", "carelake.plans.report_jobs", "carelake.plans.quality_jobs"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def lazy_jobs():
    for module_name in LAZY_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module_name:
                yield name, fn


@pytest.mark.parametrize("name,job", sorted(lazy_jobs()))
def test_no_python_evaluation(spark, sf01, name, job):
    text = plan_text(job(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("mart", [patient_summary, department_metrics])
def test_marts_have_no_python_evaluation(spark, sf01, mart):
    assert not any(node in plan_text(mart(spark, sf01)) for node in PYTHON_NODES)


def test_quality_report_reads_each_table_once(spark, sf01):
    tables = {name: read_raw(spark, sf01, name) for name in ("patients", "visits", "lab_results")}
    report = quality_report(tables, [check for check in CLINICAL_CHECKS if check.model in tables])
    assert plan_text(report).count("FileScan") == 3


def test_quality_report_deals_keys_out_before_tables_meet(spark, sf01):
    tables = {name: read_raw(spark, sf01, name) for name in ("patients", "visits", "lab_results")}
    report = quality_report(tables, [check for check in CLINICAL_CHECKS if check.model in tables])
    assert "REPARTITION_BY_NUM" in plan_text(report)


def test_quality_report_holds_no_keys_before_dealing_them_out(spark, sf01):
    tables = {name: read_raw(spark, sf01, name) for name in ("patients", "visits", "lab_results")}
    text = plan_text(quality_report(tables, [check for check in CLINICAL_CHECKS if check.model in tables]))
    assert "Aggregate" in text and "Aggregate" not in text.partition("REPARTITION_BY_NUM")[2]


def test_distinct_rows_are_counted_without_a_join(spark, sf01):
    text = plan_text(count_distinct_rows(read_raw(spark, sf01, "lab_results")))
    assert text.count("FileScan") == 1 and "Join" not in text and "Subquery" not in text


def test_erasing_patients_shuffles_no_row_that_names_its_patient(spark, sf01):
    """Also where a table is too large for Spark to send one side of a join around by itself."""
    tables = {name: read_raw(spark, sf01, name) for name in ("visits", "lab_results", "insurance_periods")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(remaining_rows(tables, tables["visits"].where("department = 'Cardiology'"))["insurance_periods"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("stage", [staged_patients, staged_visits, staged_labs])
def test_staging_is_one_stage_with_pushed_key_filters(spark, sf01, stage):
    text = plan_text(stage(spark, sf01))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(" in text


def test_a_lab_result_is_parsed_once(spark, sf01):
    text = plan_text(staged_labs(spark, sf01).select("numeric_result_value", "is_abnormal", "result_status"))
    assert text.count("RLIKE") == 1


def test_patient_mart_reads_only_needed_columns(spark, sf01):
    text = plan_text(patient_summary(spark, sf01))
    assert "treatment_plan" not in text and "chief_complaint" not in text
    assert "result_unit" not in text


def test_date_range_prunes_stored_partitions(spark, sf01):
    df = model_jobs.department_metrics_in_range_job(spark, sf01)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(visit_date" in text
    assert "visit_date#" in text and "2024-01-01" in text and "2024-06-30" in text
