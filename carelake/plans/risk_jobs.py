"""Readmission risk: learn once, store the model, score visits with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import risk
from carelake.operators.episodes import readmission_flags
from carelake.operators.reports import filter_date_range
from carelake.plans.inputs import Clock, staged_patients, staged_visits
from carelake.sources.sinks import read_current, write_table
from carelake.sources.storage import lasting_folder


def readmission_risk_job(
    spark: SparkSession, root: str, model_path: str | None = None, clock: Clock = Clock(),
    learn_before: str = "2023-12-02", start: str = "2024-01-01", end: str = "2024-11-30",
) -> DataFrame:
    """Completed visits from ``start`` to ``end`` with the risk of a return within 30 days.

    The model stored at ``model_path`` is used. Without one, a model is learned from the
    completed visits before ``learn_before``, whose 30 days were over before ``start``, and stored.
    """
    visits = staged_visits(spark, root, clock)
    features = risk.day_features(staged_patients(spark, root, clock), visits)
    if model_path is None:
        model_path = lasting_folder(spark, "readmission_model", root)
        learned = readmission_flags(visits).where(F.col("visit_date") < F.to_date(F.lit(learn_before)))
        write_table(risk.fit_risk(features, learned), model_path)
    flags = filter_date_range(readmission_flags(visits), "visit_date", start, end)
    return risk.score_risk(features, flags, read_current(spark, model_path))
