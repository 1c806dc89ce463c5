"""Approximate distinct counts stay within 5% of the exact counts on every department."""

import pytest
from pyspark.sql import functions as F

from carelake.operators import reports
from carelake.plans.inputs import staged_visits


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_estimates_within_five_percent(spark, data_root, folder):
    visits = staged_visits(spark, f"{data_root}/{folder}")
    approx = {r["department"]: r for r in reports.approx_department_uniques(visits).collect()}
    exact = {r["department"]: r for r in reports.patients_by_department(visits).collect()}
    doctors = {r["department"]: r["n"] for r in visits.groupBy("department").agg(F.count_distinct("doctor_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for dept, row in approx.items():
        assert row["total_visits"] == exact[dept]["visit_records"]
        for estimate, truth in ((row["approx_unique_patients"], exact[dept]["patients"]), (row["approx_unique_doctors"], doctors[dept])):
            assert (estimate == 0) if truth == 0 else abs(estimate - truth) <= 0.05 * truth
