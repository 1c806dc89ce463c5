"""Change-feed operators against brute-force sequential versions and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake import functions as R
from carelake.operators import history
from carelake.schemas import PATIENT_COLUMNS
from carelake.sources.raw import read_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def updates(request, spark, data_root):
    return read_raw(spark, f"{data_root}/{request.param}", "patient_updates")


def sequential_snapshot(pdf):
    """Apply daily batches one at a time, exactly as the history is defined."""
    pdf = pdf.drop_duplicates()
    received = pdf["received_at"]
    # Spark hands instants to pandas as wall-clock time in the session zone (UTC here).
    pdf["batch"] = (received.dt.tz_convert("UTC") if received.dt.tz is not None else received).dt.date
    open_from, closed, versions = {}, [], {}
    for _, batch in sorted(pdf.groupby("batch"), key=lambda kv: kv[0]):
        latest = batch.sort_values(["updated_date", "change_seq"]).groupby("patient_id").tail(1)
        for row in latest.itertuples(index=False):
            key, ts = row.patient_id, row.updated_date
            if key in open_from and not ts > open_from[key]:
                continue
            if key in open_from:
                closed.append((key, open_from[key], ts))
            open_from[key] = ts
            versions[(key, ts)] = row
    spans = {(k, f): t for k, f, t in closed}
    out = set()
    for (key, ts), row in versions.items():
        attrs = tuple(getattr(row, c) for c in PATIENT_COLUMNS)
        out.add(attrs + (ts.to_pydatetime(), spans[(key, ts)].to_pydatetime() if (key, ts) in spans else None))
    return out


def normalise(rows):
    out = set()
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            if isinstance(v, float) and v != v:
                v = None
            vals.append(v)
        out.add(tuple(vals))
    return out


def test_snapshot_matches_sequential_batches(updates):
    expected = normalise(sequential_snapshot(updates.toPandas()))
    got = history.snapshot(updates).select(*PATIENT_COLUMNS, "valid_from", "valid_to").collect()
    assert normalise(got) == expected


def test_snapshot_in_two_runs_and_replay(updates):
    day = R.utc_date("received_at")
    cut = dt.date(2021, 1, 1)
    first = history.snapshot(updates.where(day < F.lit(cut)))
    columns = [*PATIENT_COLUMNS, "valid_from", "valid_to", "is_current"]
    second = history.snapshot(updates.where(day >= F.lit(cut)), first.drop("is_current"))
    whole = history.snapshot(updates)
    assert sorted(map(tuple, second.select(*columns).collect()), key=repr) == sorted(map(tuple, whole.select(*columns).collect()), key=repr)
    replayed = history.snapshot(updates, whole.drop("is_current"))
    assert replayed.select(*columns).exceptAll(whole.select(*columns)).count() == 0
    assert replayed.count() == whole.count()


def test_versions_do_not_overlap(updates):
    h = history.snapshot(updates)
    assert h.groupBy("patient_id").agg(F.count_if(F.col("is_current")).alias("n")).where("n <> 1").count() == 0
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0


def test_upsert_laws(spark, updates, data_root):
    target = history.with_updated_date(read_raw(spark, f"{data_root}/sf0.01", "patients"))
    once = history.upsert(target, updates)
    twice = history.upsert(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    changed = updates.select("patient_id").distinct()
    assert once.join(changed, "patient_id").groupBy("patient_id").count().where("count > 1").count() == 0
    expected_rows = target.join(changed, "patient_id", "left_anti").count() + changed.count()
    assert once.count() == expected_rows


def test_upsert_refuses_other_schema(spark, updates, data_root):
    target = history.with_updated_date(read_raw(spark, f"{data_root}/sf0.01", "patients"))
    with pytest.raises(ValueError, match="does not match"):
        history.upsert(target, updates.withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError, match="retyped"):
        history.upsert(target, updates.withColumn("zip_code", F.lit(1)))


def test_incremental_law_and_first_run(updates):
    target = updates.where(F.col("received_at") < F.lit(dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)))
    new = history.incremental_rows(updates, target)
    assert history.incremental_rows(updates, target.unionByName(new)).count() == 0
    assert history.incremental_rows(updates, updates.limit(0)).count() == updates.count()
    assert history.incremental_rows(updates, None).count() == updates.count()


def test_late_changes_match_brute_force(updates):
    pdf = updates.toPandas().drop_duplicates(subset=["change_seq"])
    expected = set()
    for key, group in pdf.groupby("patient_id"):
        rows = list(group.itertuples(index=False))
        for r in rows:
            if any(o.updated_date > r.updated_date and o.received_at < r.received_at for o in rows):
                expected.add(r.change_seq)
    got = {r["change_seq"] for r in history.late_changes(updates).collect()}
    assert got == expected


def test_attributes_as_of_picks_one_version(updates):
    h = history.snapshot(updates)
    at = dt.datetime(2022, 6, 30)
    got = history.attributes_as_of(h, at)
    assert got.groupBy("patient_id").count().where("count > 1").count() == 0
    first = h.groupBy("patient_id").agg(F.min("valid_from").alias("f"))
    assert got.join(first, "patient_id").where(F.col("f") > F.lit(at)).count() == 0
