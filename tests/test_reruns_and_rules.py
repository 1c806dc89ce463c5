"""Reruns of storing jobs, quoted CSV fields, and rules at their edges."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from carelake.functions import numbers
from carelake.functions.dates import TIME_OF_DAY_PATTERN
from carelake.operators import quality
from carelake.plans import history_jobs, inputs, mart_jobs, model_jobs, stream_jobs
from carelake.sources.raw import read_table
from carelake.sources.sinks import latest_version
from carelake.sources.storage import lasting_folder


@pytest.mark.parametrize("job", [history_jobs.snapshot_patients_job, stream_jobs.stream_stage_patients_job, stream_jobs.stream_department_visit_counts_job])
def test_a_rerun_changes_nothing(spark, data_root, job):
    root = f"{data_root}/sf0.001"
    first = sorted(map(str, job(spark, root).collect()))
    again = job(spark, root)
    assert sorted(map(str, again.collect())) == first


def test_halves_and_patterns(spark):
    rows = spark.createDataFrame([(41, 4000, 8.325, "7.2\n"), (1, 3, 1.115, "1e999"), (1, 2, -0.125, "-7.5")], "part int, whole int, money double, result string")
    rows = rows.withColumn("type", rows.result.isNotNull().cast("string"))
    found = rows.select(numbers.percentage("part", "whole").alias("p"), numbers.format_currency("money").alias("m"), rows.result, "type")
    assert [(r.p, r.m) for r in found.collect()] == [(1.03, "$8.33"), (33.33, "$1.12"), (50.0, "$-0.13")]
    parsed = rows.selectExpr("'Numeric' AS kind", "result").select(numbers.numeric_result_value("kind", "result").alias("v"))
    assert [r.v for r in parsed.collect()] == [None, None, -7.5]
    assert rows.selectExpr("'09:00:00\n' AS t").where(f"t rlike r'{TIME_OF_DAY_PATTERN}'").count() == 0


@pytest.mark.parametrize("job,name", [(mart_jobs.patient_summary_job, "patient_summary"), (mart_jobs.department_metrics_job, "department_metrics")])
def test_a_mart_is_stored_and_replaced(spark, data_root, job, name):
    root = f"{data_root}/sf0.001"
    folder = lasting_folder(spark, name, root)
    rows = job(spark, root).count()
    first = latest_version(spark, folder)
    assert job(spark, root).count() == rows and latest_version(spark, folder) > first
    namespace, _, key = folder.rpartition("/")
    assert read_table(spark, key, namespace).count() == rows


def test_the_example_model_counts_each_visit_once(spark, data_root):
    root = f"{data_root}/sf0.01"
    patients = inputs.staged_patients(spark, root).select("patient_id").distinct()
    visits = inputs.staged_visits(spark, root).where("visit_status = 'Completed'")
    assert model_jobs.custom_model_job(spark, root).agg({"visits": "sum"}).first()[0] == visits.join(patients, "patient_id").count()


def test_the_current_time_is_utc():
    clock, now = inputs.Clock.now(), dt.datetime.now(dt.timezone.utc)
    assert abs(now - clock.run_ts) < dt.timedelta(minutes=1) and clock.as_of == clock.run_ts.date()


def test_a_suite_of_all_kinds_of_checks(spark):
    people = spark.createDataFrame([("1", "a", 5), ("1", "x", -1), (None, "x", -2), ("2", None, None)], "id string, kind string, age int")
    visits = spark.createDataFrame([("1",), ("3",), ("3",), (None,)], "id string")
    checks = [
        quality.Check("people", "id", "unique"), quality.Check("people", "id", "not_null"), quality.Check("people", "age < 0", "rule"),
        quality.Check("people", "kind", "accepted_values", values=("a", "b")), quality.Check("visits", "id", "relationships", "people", "id"),
        quality.Check("people", "age > 5", "rule"),
    ]
    found = {(r.column_name, r.test): (r.failures, r.status) for r in quality.quality_report({"people": people, "visits": visits}, checks).collect()}
    assert found == {
        ("id", "unique"): (1, "fail"), ("id", "not_null"): (1, "fail"), ("age < 0", "rule"): (2, "fail"),
        ("kind", "accepted_values"): (1, "fail"), ("id", "relationships"): (2, "fail"), ("age > 5", "rule"): (0, "pass"),
    }
