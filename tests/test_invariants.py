"""Laws that tie the marts to the staged tables, and reruns of the nightly build."""

import tempfile

from pyspark.sql import functions as F

from carelake.operators import marts
from carelake.plans import nightly
from carelake.plans.inputs import staged_labs, staged_patients, staged_visits


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_mart_totals_match_staged_counts(spark, sf01):
    p, v, lab = staged_patients(spark, sf01), staged_visits(spark, sf01), staged_labs(spark, sf01)
    ps = marts.patient_summary(p, v, lab)
    assert ps.count() == p.count()
    staged_visit_rows = v.count()
    assert total(marts.department_metrics(v, lab, "2025-01-01T06:00:00+00:00"), "total_visits") == staged_visit_rows
    assert total(marts.monthly_trends(v), "monthly_visits") == staged_visit_rows
    matched = v.join(p.select("patient_id").distinct(), "patient_id").count()
    assert total(ps.dropDuplicates(["patient_id"]), "total_visits") == matched


def test_raw_rows_are_staged_or_rejected(spark, data_root):
    from carelake.operators import quality
    from carelake.sources.raw import read_raw

    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        raw = {n: read_raw(spark, root, n) for n in ("patients", "visits", "lab_results")}
        rejected = {r["table_name"]: r["count"] for r in quality.rejected_staging_rows(raw).groupBy("table_name").count().collect()}
        staged = {
            "patients": staged_patients(spark, root).count(),
            "visits": staged_visits(spark, root).count(),
            "lab_results": staged_labs(spark, root).count(),
        }
        for name, df in raw.items():
            assert df.count() == staged[name] + rejected.get(name, 0), (folder, name)
