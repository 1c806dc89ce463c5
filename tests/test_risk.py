"""The readmission risk rests on the past only. All rows are made up for the test."""

import datetime as dt

from carelake.operators import risk
from carelake.operators.episodes import readmission_flags

START = dt.date(2023, 1, 1)


def _visits(spark, days):
    rows = [(f"{p}-{d}", p, START + dt.timedelta(d), "x", "Routine", "Completed", None) for p, d in days]
    return spark.createDataFrame(rows, "visit_id string, patient_id string, visit_date date, department string, visit_type string, visit_status string, follow_up_date date")


def test_later_visits_change_no_feature_and_frequent_patients_rank_first(spark):
    often, rarely = [("often", d) for d in range(0, 300, 10)], [("rarely", d) for d in range(0, 300, 60)]
    patients = spark.createDataFrame([("often", dt.date(1980, 1, 1))], "patient_id string, date_of_birth date")
    visits = _visits(spark, [*often, *often[:3], *rarely])
    features = risk.day_features(patients, visits)
    early = {tuple(r) for r in risk.day_features(patients, _visits(spark, [x for x in [*often, *often[:3], *rarely] if x[1] <= 120])).collect()}
    assert early == {tuple(r) for r in features.where("visit_date <= date'2023-05-01'").collect()}

    flags = readmission_flags(visits)
    scored = risk.score_risk(features, flags, risk.fit_risk(features, flags)).where("visit_date > date'2023-03-01'").collect()
    assert min(r.risk for r in scored if r.patient_id == "often") > max(r.risk for r in scored if r.patient_id == "rarely")
    unlearned = risk.score_risk(features, flags, risk.fit_risk(features, flags.where("false"))).collect()
    assert len(unlearned) == visits.count() and {r.risk for r in unlearned} == {0.5}
