"""All tiles of the operations dashboard in one table, and diagnoses that occur together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake import functions as R
from carelake.operators import reports
from carelake.operators.episodes import readmission_flags
from carelake.operators.reports import filter_date_range, is_critical

SHARES = ("Department Utilization", "Readmission Rate")


def _entry(tile: str, item: Column, counted: Column | None = None, shown: Column | None = None) -> Column:
    """What a row adds to a tile; nothing unless ``shown``."""
    entry = F.struct(F.lit(tile).alias("tile"), item.cast("string").alias("item"), (F.lit(1) if counted is None else counted.cast("int")).alias("part"))
    return entry if shown is None else F.when(shown, entry)


def _counted(rows: DataFrame, *entries: Column) -> DataFrame:
    """Parts and rows per tile and item, in one pass over ``rows``."""
    entries = rows.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return entries.groupBy("tile", "item").agg(F.sum("part").alias("part"), F.count(F.lit(1)).alias("total"))


def operations_dashboard(visits: DataFrame, labs: DataFrame, start, end) -> DataFrame:
    """One row per tile and item for visits and results of a date range, both ends included.

    The tiles for emergency visits and pending results always have a row. A return
    visit after ``end`` still counts as a readmission.
    """
    nothing, hour = F.lit(None).cast("string"), F.lpad(F.hour("visit_datetime").cast("string"), 2, "0")
    tiles = _counted(
        filter_date_range(visits, "visit_date", start, end),
        _entry("Emergency Visits", nothing, shown=F.col("visit_type") == "Emergency"),
        _entry("Department Utilization", F.col("department")),
        _entry("Patient Flow by Hour", hour, shown=F.col("visit_datetime").isNotNull()),
    ).unionByName(_counted(
        filter_date_range(labs, "test_date", start, end),
        _entry("Lab Results Pending", nothing, shown=F.col("result_value").isNull()),
        _entry("Critical Lab Values", F.col("test_name"), shown=is_critical()),
    )).unionByName(_counted(
        filter_date_range(readmission_flags(visits), "visit_date", start, end),
        _entry("Readmission Rate", F.col("department"), F.col("readmitted")),
    ))
    always = visits.sparkSession.createDataFrame([("Emergency Visits", None, 0, 0), ("Lab Results Pending", None, 0, 0)], tiles.schema)
    tiles = tiles.unionByName(always).groupBy("tile", "item").agg(F.sum("part").alias("part"), F.sum("total").alias("total"))
    # There is one row per department, hour or test here, so a tile fits one task.
    of_all = F.sum("total").over(Window.partitionBy("tile"))
    whole = F.when(F.col("tile") == "Department Utilization", of_all).otherwise(F.col("total"))
    value = F.when(F.col("tile").isin(*SHARES), R.percentage("part", whole)).otherwise(F.col("part").cast("double"))
    return tiles.select("tile", "item", value.alias("value"))


def dashboards_in_range(visits: DataFrame, labs: DataFrame, surveys: DataFrame, start, end) -> DataFrame:
    """The charts of the executive, department, lab and quality dashboards: ``(chart, item, value)``.

    Visits and results count by their own date, both ends included. 'Patient Count' and 'Compliance Rate', the
    share of required follow-ups that have a date, always have a row.
    """
    visits, labs = filter_date_range(visits, "visit_date", start, end), filter_date_range(labs, "test_date", start, end)

    def charts(rows: DataFrame, item: Column, **values: Column) -> DataFrame:
        """One chart per keyword; its name is the keyword with spaces."""
        return rows.select(F.inline(F.array(*(
            F.struct(F.lit(name.replace("_", " ")).alias("chart"), item.cast("string").alias("item"), value.cast("double").alias("value")) for name, value in values.items()))))

    departments = visits.groupBy("department").agg(
        R.percentage(F.count_if(F.col("visit_status") == "Completed"), F.count(F.lit(1))).alias("completion"),
        (F.avg("duration_minutes") / reports.MINUTES_PER_DAY).alias("stay"), F.count_distinct("patient_id").alias("patients"))
    required = F.col("follow_up_required")
    overall = visits.agg(F.count_distinct("patient_id").alias("patients"), R.percentage(F.count_if(required & F.col("follow_up_date").isNotNull()), F.count_if(required)).alias("compliance"))
    found = [
        charts(departments, F.col("department"), Department_Efficiency=F.col("completion"), Average_Length_of_Stay=F.col("stay"), Patient_Count_by_Department=F.col("patients")),
        charts(reports.satisfaction(visits, surveys), F.col("department"), Patient_Satisfaction=F.col("avg_satisfaction")),
        charts(reports.satisfaction(visits, surveys, "month"), F.substring(F.col("month").cast("string"), 1, 7), Patient_Satisfaction_Trend=F.col("avg_satisfaction")),
        charts(reports.abnormal_by_test(labs), F.col("test_name"), Abnormal_Results_by_Test_Type=F.col("abnormal_results")),
        charts(reports.lab_results_trend(labs), F.col("test_date"), Lab_Results_Trend=F.col("results")),
        charts(overall, F.lit(None), Patient_Count=F.col("patients"), Compliance_Rate=F.col("compliance")),
    ]
    return reduce(DataFrame.unionByName, found)


def diagnosis_comorbidity(visits: DataFrame) -> DataFrame:
    """Pairs of diagnosis codes that patients have in common, and their lift over chance.

    Patients with the same set of codes are counted together before pairs are formed,
    so frequent combinations are expanded once.
    """
    codes = visits.where(F.col("diagnosis_code").isNotNull()).groupBy("patient_id").agg(F.sort_array(F.collect_set("diagnosis_code")).alias("codes"))
    sets = codes.groupBy("codes").agg(F.count(F.lit(1)).alias("patients"))
    everyone = sets.select(F.sum("patients")).scalar()
    single = sets.select(F.explode("codes").alias("code"), "patients").groupBy("code").agg(F.sum("patients").alias("patients"))
    pairs = sets.select(F.posexplode("codes").alias("at", "code_a"), "codes", "patients")
    pairs = pairs.select("code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b"), "patients")
    pairs = pairs.groupBy("code_a", "code_b").agg(F.sum("patients").alias("patients_both"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("code").alias(f"code_{side}"), F.col("patients").alias(f"patients_{side}")), f"code_{side}")
    lift = F.col("patients_both") * everyone / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return pairs.select("code_a", "code_b", "patients_a", "patients_b", "patients_both", lift.alias("lift"))
