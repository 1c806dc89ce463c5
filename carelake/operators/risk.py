"""The risk that a patient returns within 30 days of a completed visit.

A logistic model over what is known on the day of the visit. It is a small table of
weights, so it can be stored like any other and applied as one SQL expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("month", "quarter", "year", "pace", "last_visit", "follow_up", "emergency", "age", "known")


def day_features(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """FEATURES per patient and visit day, from that day's visits, earlier ones and the birth date."""
    soon = F.datediff("follow_up_date", "visit_date").between(1, 30)
    days = visits.groupBy("patient_id", "visit_date").agg(
        F.coalesce(F.max(soon.cast("double")), F.lit(0.0)).alias("follow_up"),
        F.coalesce(F.max((F.col("visit_type") == "Emergency").cast("double")), F.lit(0.0)).alias("emergency"),
    ).withColumn("_day", F.unix_date("visit_date"))
    by_day = Window.partitionBy("patient_id").orderBy("_day")

    def recent(length: int):
        return F.log1p(F.count(F.lit(1)).over(by_day.rangeBetween(-length, 0)).cast("double"))

    so_far, first = F.row_number().over(by_day), F.min("_day").over(by_day)
    days = days.select(
        "*", recent(30).alias("month"), recent(90).alias("quarter"), recent(365).alias("year"),
        F.log(so_far / (F.col("_day") - first + 60)).alias("pace"),
        F.log1p(F.coalesce(F.col("_day") - F.lag("_day").over(by_day), F.lit(1000)).cast("double")).alias("last_visit"))
    born = patients.groupBy("patient_id").agg(F.min("date_of_birth").alias("_born"))
    age = F.datediff("visit_date", "_born") / 36525
    return days.join(born, "patient_id", "left").select(
        "patient_id", "visit_date", *FEATURES[:7], F.coalesce(age, F.lit(0.0)).alias("age"), F.col("_born").isNotNull().cast("double").alias("known"))


def fit_risk(features: DataFrame, flags: DataFrame) -> DataFrame:
    """Learn from flagged visits; returns ``(feature, weight)``, with the intercept under ''.

    Without any visit to learn from all weights are 0.
    """
    rows = flags.join(features, ["patient_id", "visit_date"]).select(F.col("readmitted").cast("double").alias("label"), *FEATURES)
    weights = [0.0] * (len(FEATURES) + 1)
    if not rows.isEmpty():
        model = LogisticRegression(regParam=1e-3, family="binomial").fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
        weights = [float(model.intercept), *map(float, model.coefficients)]
    return flags.sparkSession.createDataFrame(list(zip(("", *FEATURES), weights, strict=True)), "feature string, weight double")


def score_risk(features: DataFrame, flags: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` to flagged visits; those of one patient and day have the same."""
    weights = dict(model.collect())  # one row per feature
    total = reduce(lambda a, b: a + b, [F.col(name) * weights[name] for name in FEATURES], F.lit(weights[""]))
    risks = features.select("patient_id", "visit_date", (1 / (1 + F.exp(-total))).alias("risk"))
    return flags.join(risks, ["patient_id", "visit_date"]).select("visit_id", "patient_id", "visit_date", "readmitted", "risk")
