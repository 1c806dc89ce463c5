"""Boundary cases of the column rules, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake import functions as R


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


def many(spark, expr, values, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r["y"] for r in df.select("i", expr(F.col("x")).alias("y")).orderBy("i").collect()]


def test_age_counts_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2006, 12, 31),)], "dob date")
    assert df.select(R.calculate_age("dob", dt.date(2024, 1, 1))).first()[0] == 18


def test_age_in_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2006, 12, 31),), (dt.date(2006, 1, 1),), (None,)], "dob date")
    got = [r[0] for r in df.select(R.calculate_age("dob", dt.date(2024, 1, 1), completed_years=True)).collect()]
    assert got == [17, 18, None]


def test_age_group_boundaries(spark):
    got = many(spark, R.age_group, [-1, 17, 18, 64, 65, None], "bigint")
    assert got == ["Pediatric", "Pediatric", "Adult", "Adult", "Senior", "Senior"]


def test_care_and_result_categories_are_exact(spark):
    assert many(spark, R.care_category, ["Emergency", "emergency", "Emergency ", "Follow-up", None], "string") == [
        "Urgent Care",
        "Other",
        "Other",
        "Routine Care",
        "Other",
    ]
    assert many(spark, R.result_category, ["Elevated", "high", None, "Within Range", "Below Normal"], "string") == [
        "High",
        "Unknown",
        "Unknown",
        "Normal",
        "Low",
    ]


def test_length_and_efficiency_boundaries(spark):
    assert many(spark, R.visit_length_category, [29, 30, 60, 61, None], "bigint") == [
        "Short",
        "Standard",
        "Standard",
        "Extended",
        "Extended",
    ]
    assert many(spark, R.efficiency_category, [29.9, 30.0, 60.0, 60.1, None], "double") == [
        "Efficient",
        "Standard",
        "Standard",
        "Extended",
        "Extended",
    ]


def test_utilization_boundaries(spark):
    assert many(spark, R.utilization_category, [0, None, 1, 4, 5, 10, 11], "bigint") == [
        "No Visits",
        "No Visits",
        "Low Utilizer",
        "Low Utilizer",
        "Moderate Utilizer",
        "Moderate Utilizer",
        "High Utilizer",
    ]


def test_emergency_category_uses_unrounded_share(spark):
    df = spark.createDataFrame([(9, 100), (10, 100), (20, 100), (20001, 100000), (0, 0)], "e bigint, t bigint")
    got = [r[0] for r in df.select(R.emergency_category("e", "t")).collect()]
    assert got == ["Low Emergency", "Moderate Emergency", "Moderate Emergency", "High Emergency", "Low Emergency"]


def test_email_rule(spark):
    assert many(spark, R.is_valid_email, ["@", "", None, "a@b"], "string") == [True, False, False, True]


def test_phone_rules_differ(spark):
    assert many(spark, R.has_valid_phone, ["(21)555-019", "21 555 0199", None], "string") == [True, False, False]
    assert many(spark, R.is_valid_phone, ["(21)555-019", "21 555 0199", None], "string") == [False, True, False]
    assert many(spark, R.normalize_phone, ["(212) 555-0199", None], "string") == ["212 5550199", None]


def test_coverage_and_followup_flags(spark):
    df = spark.createDataFrame(
        [(100.0, 0.0, True, None), (100.0, None, True, dt.date(2024, 1, 1)), (100.0, 80.0, None, dt.date(2024, 1, 1))],
        "cost double, cov double, req boolean, fu date",
    )
    rows = df.select(R.has_insurance_coverage("cost", "cov"), R.has_scheduled_followup("req", "fu")).collect()
    assert [tuple(r) for r in rows] == [(False, False), (False, True), (True, False)]


def test_numeric_parsing_and_abnormal_flag(spark):
    values = ["15", "35", "36", "12", "98.6F", "140/90", "nan", "Infinity", "1e3", " 7.2", "1,200", "", "-.5", "+3."]
    df = spark.createDataFrame([("Numeric", v, 15.0, 35.0) for v in values] + [("Text", "12", 15.0, 35.0), ("Numeric", "40", None, 35.0)],
                               "t string, v string, lo double, hi double")
    num = R.numeric_result_value("t", "v")
    rows = df.select(num.alias("n"), R.is_abnormal(num, "lo", "hi").alias("a")).collect()
    got = [(r["n"], r["a"]) for r in rows]
    assert got == [
        (15.0, False),
        (35.0, False),
        (36.0, True),
        (12.0, True),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (1000.0, True),
        (None, None),
        (None, None),
        (None, None),
        (-0.5, True),
        (3.0, True),
        (None, None),
        (40.0, None),
    ]


def test_inverted_range_makes_every_value_abnormal(spark):
    df = spark.createDataFrame([(20.0, 30.0, 10.0)], "v double, lo double, hi double")
    assert df.select(R.is_abnormal("v", "lo", "hi")).first()[0] is True


def test_currency_labels(spark):
    got = many(spark, R.format_currency, [1234.0, -12.5, 0.125, None, -0.0, 1e6], "double")
    assert got == ["$1234.00", "$-12.50", "$0.13", None, "$0.00", "$1000000.00"]


def test_ratios(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (None, 3), (2, None)], "a bigint, b bigint")
    rows = df.select(R.abnormal_percentage("a", "b"), R.percentage("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(0.0, None), (33.33, 33.33), (None, None), (0.0, None)]


def test_round2_halves_away_from_zero(spark):
    assert many(spark, R.round2, [0.125, -0.125, 2.675, 12.5], "double") == [0.13, -0.13, 2.68, 12.5]


def test_combine_datetime_rejects_loose_times(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), t) for t in ["09:05:00", "9:05", "24:00:00", "23:59:59", None]] + [(None, "10:00:00")],
        "d date, t string",
    )
    got = [r[0] for r in df.select(R.combine_datetime("d", "t")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 9, 5), None, None, dt.datetime(2024, 3, 1, 23, 59, 59), None, None]


def test_names_trim_unicode_space(spark):
    # Made-up names with tab, no-break space and lower case.
    got = many(spark, R.normalize_name, ["\t ana ", " Łukasz ", None], "string")
    assert got == ["ANA", "ŁUKASZ", None]
    assert many(spark, R.normalize_email, [" User@Example.COM\t"], "string") == ["user@example.com"]


def test_quarter_and_days(spark):
    df = spark.createDataFrame([(dt.date(2021, 8, 3), dt.date(2021, 7, 30))], "a date, b date")
    row = df.select(R.quarter_label("a"), R.days_between("a", "b"), R.days_since("b", dt.date(2021, 8, 3))).first()
    assert tuple(row) == ("Q3 2021", -4, 4)


@pytest.mark.parametrize("unit,expected", [("day", dt.date(2021, 8, 3)), ("month", dt.date(2021, 8, 1)), ("year", dt.date(2021, 1, 1))])
def test_date_bucket(spark, unit, expected):
    df = spark.createDataFrame([(dt.date(2021, 8, 3),)], "a date")
    assert df.select(R.date_bucket("a", unit)).first()[0] == expected
