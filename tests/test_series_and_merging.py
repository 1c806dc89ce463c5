"""Hand-worked answers for retests, trends, the dashboard, merged patients and compared marts.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from carelake.operators import dashboard, history, marts, merging, quality
from carelake.plans.history_jobs import load_patient_changes
from carelake.sources.sinks import latest_version, read_current, write_table


def day(text):
    return dt.date.fromisoformat(text)


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_pairs_of_diagnoses(spark):
    visits = spark.createDataFrame(
        [("p", "A"), ("p", "B"), ("p", "B"), ("q", "B"), ("q", "A"), ("r", "A"), ("s", "C"), ("t", None)], "patient_id string, diagnosis_code string")
    assert rows(dashboard.diagnosis_comorbidity(visits)) == [("A", "B", 3, 2, 2, pytest.approx(2 * 4 / 6))]


def test_dashboard_tiles(spark):
    visits = spark.createDataFrame(
        [
            ("1", "p", day("2024-01-05"), at("2024-01-05 09:10"), "X", "Emergency", "Completed"),
            ("2", "p", day("2024-02-01"), None, "X", "Routine", "Completed"),
            ("3", "q", day("2024-01-06"), at("2024-01-06 09:50"), None, "emergency", "Cancelled"),
        ],
        "visit_id string, patient_id string, visit_date date, visit_datetime timestamp, department string, visit_type string, visit_status string",
    )
    labs = spark.createDataFrame(
        [("1", "t", day("2024-01-31"), "9", 9.0, 1.0, 2.0), ("2", "t", day("2024-02-01"), None, None, 1.0, 2.0)],
        "lab_result_id string, test_name string, test_date date, result_value string, numeric_result_value double, reference_range_min double, reference_range_max double",
    )
    assert rows(dashboard.operations_dashboard(visits, labs, "2024-01-01", "2024-01-31")) == sorted([
        ("Emergency Visits", None, 1.0), ("Lab Results Pending", None, 0.0), ("Department Utilization", "X", 50.0), ("Department Utilization", None, 50.0),
        ("Patient Flow by Hour", "09", 2.0), ("Critical Lab Values", "t", 1.0), ("Readmission Rate", "X", 100.0),
    ], key=str)


def test_merging_keeps_rows_and_leaves_ambiguous_groups(spark):
    born = day("1980-01-01")
    people = [("A", "X", born, "1"), ("A", "X", born, "2"), ("A", "X", born, "2"), ("B", "X", born, "3"), ("B", "X", born, "4"), ("C", "X", born, "4"),
              ("C", "X", born, "5"), ("D", None, born, "6"), ("D", None, born, "7"), ("E", "X", born, "8")]
    patients = spark.createDataFrame(people, "first_name string, last_name string, date_of_birth date, patient_id string")
    visits = spark.createDataFrame([("2",), ("2",), ("1",), ("4",), ("9",)], "patient_id string")
    labs = spark.createDataFrame([("2",), ("5",)], "patient_id string")
    plan = merging.merge_plan(patients, visits, labs)
    assert rows(plan.drop("last_name", "date_of_birth")) == [("A", "1", 1, 2, 1, False), ("B", "3", 1, 1, 0, True), ("C", "4", 1, 0, 1, True)]
    members = merging.duplicate_members(patients)
    replaced = merging.replaced_ids(members)
    assert rows(replaced) == [("2", "1")]
    assert rows(merging.move_to_survivor(visits, replaced)) == [("1",), ("1",), ("1",), ("4",), ("9",)]
    assert rows(merging.merge_report(members, visits, labs)) == [("1", 1, 3, 1, "Low Utilizer", "Low Utilizer")]
    again = patients.join(replaced, "patient_id", "left_anti")
    assert merging.replaced_ids(merging.duplicate_members(again)).isEmpty()


def test_compared_marts_swap_with_their_sides(spark):
    schema = "department string, total_visits bigint, labs bigint, total_revenue double"
    prod = spark.createDataFrame([("a", 1, 1, 5.0), ("b", 1, 1, 5.0), (None, 2, 2, 1.0)], schema)
    dev = spark.createDataFrame([("b", 1, 2, 5.0), ("c", 1, 1, None), (None, 2, 2, 3.0)], schema)
    expected = [("a", "removed", 1, None, 5.0, None), ("b", "changed", 1, 1, 5.0, 5.0), ("c", "added", None, 1, None, None), (None, "same", 2, 2, 1.0, 3.0)]
    assert rows(marts.compare_departments(prod, dev)) == sorted(expected, key=str)
    swap = {"added": "removed", "removed": "added"}
    swapped = [(d, swap.get(c, c), w, v, s, r) for d, c, v, w, r, s in expected]
    assert rows(marts.compare_departments(dev, prod)) == sorted(swapped, key=str)


def test_incremental_load_skips_late_changes(spark, tmp_path):
    table = f"{tmp_path}/patients"
    write_table(spark.createDataFrame([("1", "old", None), ("1", "copy", None), (None, "kept", None)], "patient_id string, city string, updated_date timestamp"), table)
    schema = "patient_id string, city string, updated_date timestamp, change_seq bigint, received_at timestamp"
    first = [("1", "new", at("2024-01-02"), 1, at("2024-01-03"))]
    later = [*first, ("1", "late", at("2024-01-01"), 2, at("2024-01-04")), ("2", "more", at("2024-01-05"), 3, at("2024-01-05"))]
    load_patient_changes(spark, table, spark.createDataFrame(first, schema))
    load_patient_changes(spark, table, spark.createDataFrame(later, schema))
    version = latest_version(spark, table)
    load_patient_changes(spark, table, spark.createDataFrame(later, schema))
    assert latest_version(spark, table) == version
    assert rows(read_current(spark, table), "patient_id", "city") == [("1", "new"), ("2", "more"), (None, "kept")]
    with pytest.raises(ValueError):
        load_patient_changes(spark, table, spark.createDataFrame(later, schema.replace("city", "town")))
    assert history.incremental_rows(spark.createDataFrame(later, schema), read_current(spark, table)).isEmpty()


def test_full_suite_names_its_rules():
    assert len(quality.FULL_SUITE) == 35
    assert {c.column_name for c in quality.FULL_SUITE if c.test == "rule"} == {*quality.VISIT_RULES, "valid_age"}
