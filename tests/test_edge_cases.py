"""Edge cases of marts, checks and visit-sequence operators on rows built here (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import episodes, marts, quality, reports, staging
from carelake.schemas import LAB_RESULTS, PATIENTS, VISITS

RUN_TS = dt.datetime(2025, 1, 1, 6, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 1, 1)


def patient(pid):
    return (pid, "A", "B", dt.date(1980, 1, 1), "a@b", "555", "x", "c", "s", "1", "F", "O+", "Plan", "n", "p")


def visit(vid, pid, day, dept="Cardiology", vtype="Routine", status="Completed", minutes=30):
    return (vid, pid, day, "10:00:00", dept, "Dr", "S", vtype, "c", "d", "z", "p", minutes, 10.0, 5.0, 5.0, status, False, None)


def lab(lid, pid, vid, ttype="Numeric", value="20"):
    return (lid, pid, vid, "t", ttype, "Blood", dt.date(2024, 1, 1), "10:00:00", value, "u", 15.0, 35.0, "Normal", "L", "S", "T", True, False)


def test_patient_without_visits_and_same_day_visits(spark):
    p = staging.stg_patients(spark.createDataFrame([patient("P1"), patient("P2")], PATIENTS), AS_OF, RUN_TS)
    day = dt.date(2024, 5, 1)
    v = staging.stg_visits(spark.createDataFrame([visit("V1", "P1", day), visit("V2", "P1", day)], VISITS), RUN_TS)
    lab_df = staging.stg_lab_results(spark.createDataFrame([], LAB_RESULTS), AS_OF, RUN_TS)
    rows = {r["patient_id"]: r for r in marts.patient_summary(p, v, lab_df).collect()}
    assert (rows["P1"]["total_visits"], rows["P1"]["unique_visit_days"]) == (2, 1)
    assert (rows["P2"]["total_visits"], rows["P2"]["unique_visit_days"]) == (0, 0)
    assert rows["P2"]["emergency_visits"] is None and rows["P2"]["total_visit_costs"] is None
    assert rows["P2"]["utilization_category"] == "No Visits" and rows["P2"]["lab_status"] == "No Lab Tests"


def test_department_lab_counts(spark):
    day = dt.date(2024, 5, 1)
    v = staging.stg_visits(
        spark.createDataFrame(
            [
                visit("V1", "P1", day, "Cardiology"),
                visit("V1", "P1", day, "Cardiology"),  # repeated visit id: its labs count twice
                visit("V2", "P1", day, "Oncology"),  # no labs
                visit("V3", "P1", day, None),  # NULL department never reaches labs
            ],
            VISITS,
        ),
        RUN_TS,
    )
    labs = staging.stg_lab_results(
        spark.createDataFrame([lab("L1", "P1", "V1"), lab("L2", "P1", "V1", "Text", "Neg"), lab("L3", "P1", "V3")], LAB_RESULTS),
        AS_OF,
        RUN_TS,
    )
    rows = {r["department"]: r for r in marts.department_metrics(v, labs, RUN_TS).collect()}
    assert (rows["Cardiology"]["total_lab_tests"], rows["Cardiology"]["unique_test_types"]) == (4, 2)
    assert rows["Cardiology"]["avg_numeric_result"] == 20.0
    assert (rows["Oncology"]["total_lab_tests"], rows["Oncology"]["avg_numeric_result"]) == (0, None)
    assert (rows[None]["total_lab_tests"], rows[None]["abnormal_tests"], rows[None]["unique_test_types"]) == (0, 0, 0)


def test_unique_and_relationship_checks_ignore_nulls(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), ("a", None), ("a", "z"), ("b", "q")], "k string, fk string")
    parent = spark.createDataFrame([("x",), (None,), ("y",)], "pk string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    orphans = sorted(r["fk"] for r in quality.check_relationship(df, "fk", parent, "pk").collect())
    assert orphans == ["q", "z"]
    assert quality.check_not_null(df, "k").count() == 2


def test_quality_report_counts_planted_violations(spark):
    clean = spark.createDataFrame([("P1",), ("P2",)], "patient_id string")
    dirty = spark.createDataFrame([("P1",), ("P1",), ("P1",), ("P2",), ("P2",), (None,)], "patient_id string")
    checks = [quality.Check("clean", "patient_id", "unique"), quality.Check("dirty", "patient_id", "unique"),
              quality.Check("dirty", "patient_id", "not_null"), quality.Check("dirty", "patient_id", "relationships", "clean", "patient_id")]
    got = {(r["model"], r["test"]): (r["failures"], r["status"]) for r in quality.quality_report({"clean": clean, "dirty": dirty}, checks).collect()}
    assert got == {
        ("clean", "unique"): (0, "pass"),
        ("dirty", "unique"): (2, "fail"),
        ("dirty", "not_null"): (1, "fail"),
        ("dirty", "relationships"): (0, "pass"),
    }


def test_readmission_window_boundaries(spark):
    base = dt.date(2024, 1, 1)
    rows = []
    for pid, gap in [("A", 0), ("B", 1), ("C", 30), ("D", 31)]:
        rows.append(visit(f"{pid}1", pid, base))
        rows.append(visit(f"{pid}2", pid, base + dt.timedelta(days=gap)))
    rows.append(visit("E1", "E", base))
    rows.append(visit("E2", "E", base + dt.timedelta(days=5), status="Cancelled"))
    v = staging.stg_visits(spark.createDataFrame(rows, VISITS), RUN_TS)
    got = {r["visit_id"]: r["readmitted"] for r in episodes.readmission_flags(v, 30).collect()}
    assert got == {"A1": False, "A2": False, "B1": True, "B2": False, "C1": True, "C2": False,
                   "D1": False, "D2": False, "E1": False}


def test_care_episodes_split_on_gaps(spark):
    base = dt.date(2024, 1, 1)
    offsets = [0, 0, 30, 61, 100]
    v = staging.stg_visits(
        spark.createDataFrame([visit(f"V{i}", "P", base + dt.timedelta(days=o)) for i, o in enumerate(offsets)], VISITS), RUN_TS
    )
    got = [tuple(r) for r in episodes.care_episodes(v, 30).orderBy("episode_number").select(
        "episode_number", "episode_start", "episode_end", "visits").collect()]
    assert got == [(1, base, base + dt.timedelta(days=30), 3), (2, base + dt.timedelta(days=61), base + dt.timedelta(days=61), 1),
                   (3, base + dt.timedelta(days=100), base + dt.timedelta(days=100), 1)]


def test_lab_visit_consistency_repeats_pairs(spark):
    day = dt.date(2024, 1, 2)
    v = staging.stg_visits(spark.createDataFrame([visit("V1", "P1", day), visit("V1", "P1", day)], VISITS), RUN_TS)
    labs = staging.stg_lab_results(spark.createDataFrame([lab("L1", "P2", "V1"), lab("L2", "P1", "V1")], LAB_RESULTS), AS_OF, RUN_TS)
    got = sorted(tuple(r) for r in episodes.lab_visit_consistency(v, labs).collect())
    assert got == [("L1", "V1", "patient_mismatch")] * 2 + [("L1", "V1", "test_before_visit")] * 2 + [("L2", "V1", "test_before_visit")] * 2


def test_rule_violations_skip_nulls(spark):
    day = dt.date(2024, 1, 2)
    rows = [visit("V1", "P", day), visit("V2", "P", day, minutes=-5), visit("V3", "P", day, minutes=None)]
    v = staging.stg_visits(spark.createDataFrame(rows, VISITS), RUN_TS).withColumn(
        "visit_cost", F.when(F.col("visit_id") == "V1", F.lit(-1.0)).otherwise(F.col("visit_cost"))
    )
    got = sorted(tuple(r) for r in quality.rule_violations(v).collect())
    assert got == [("V1", "coverage_exceeds_cost"), ("V1", "negative_cost"), ("V2", "negative_duration")]


def test_number_rows_is_a_total_order(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), F.col("id"))
    numbered = reports.number_rows(df, [F.col("g").desc(), F.col("id").asc()]).collect()
    got = [(r["position"], r["g"], r["id"]) for r in numbered]
    expected = sorted(((g, i) for g, i in ((i % 37, i) for i in range(1000))), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(n + 1, g, i) for n, (g, i) in enumerate(expected)]


def test_distinct_rows_with_hash_collisions_and_signed_zero(spark):
    # Made-up rows: NULLs in different positions hash alike; -0.0 equals 0.0.
    df = spark.createDataFrame(
        [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", None, 0.0), ("b", "b", None), ("b", "b", None)],
        "x string, y string, z double",
    )
    row = quality.count_distinct_rows(df).first()
    assert (row["total_rows"], row["distinct_rows"]) == (6, 3)
    assert quality.count_distinct_rows(df.limit(0)).first()["total_rows"] == 0


def test_column_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b double")
    rows = {r["column_name"]: tuple(r)[2:] for r in quality.column_null_profile({"t": empty}).collect()}
    assert rows == {"a": (0, 0, 0), "b": (0, 0, 0)}
