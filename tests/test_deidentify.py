"""De-identified tables link by key and hold no ids. The rows and secrets are made up for the test."""

import datetime as dt

from carelake.operators import deidentify


def test_keys_link_tables_only_with_the_same_secret(spark):
    visits = spark.createDataFrame(
        [("v1", "p1", dt.date(2023, 12, 30)), ("v1", "p1", dt.date(2023, 12, 30)), ("v2", "p1", dt.date(2024, 1, 2)), ("p1", "p2", dt.date(2024, 5, 1))],
        "visit_id string, patient_id string, visit_date date")
    for name in ("department", "visit_type", "care_category", "diagnosis_code", "duration_minutes", "visit_cost", "visit_status"):
        visits = visits.selectExpr("*", f"'same' as {name}")
    patients = spark.createDataFrame([("p1", "NY", "F", "A+", 97), ("p2", None, "M", None, None)], "patient_id string, state string, gender string, blood_type string, age bigint")
    labs = spark.createDataFrame(
        [("p1", "v2", dt.date(2024, 1, 3), "t", 1.5, "g", "High"), ("p1", None, dt.date(2024, 1, 3), "t", None, None, "Unknown")],
        "patient_id string, visit_id string, test_date date, test_name string, numeric_result_value double, result_unit string, result_category string")

    rows = deidentify.research_visits(visits, b"made up").collect()
    assert sorted((r.visit_year, r.days_since_first_visit) for r in rows) == [(2023, 0), (2023, 0), (2024, 0), (2024, 3)]
    assert len({r.patient_key for r in rows}) == 2 and len({r.visit_key for r in rows}) == 3
    assert not {r.patient_key for r in rows} & {r.visit_key for r in rows}
    people = {r.patient_key: r.age for r in deidentify.research_patients(patients, b"made up").collect()}
    assert set(people) == {r.patient_key for r in rows} and set(people.values()) == {90, None}
    keys = [r.visit_key for r in deidentify.research_labs(labs, b"made up").collect()]
    assert None in keys and {k for k in keys if k} <= {r.visit_key for r in rows}
    other = deidentify.research_visits(visits, b"another").collect()
    assert not {r.patient_key for r in rows} & {r.patient_key for r in other}
    assert "made up" not in deidentify.research_visits(visits, b"made up")._jdf.queryExecution().toString()
