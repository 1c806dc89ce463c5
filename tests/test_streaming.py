"""Streaming refreshes: files arrive over several runs with restarts; the end state equals the batch result."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import history, staging
from carelake.schemas import PATIENT_UPDATES, VISITS
from carelake.sources.raw import table_path
from carelake.sources.sinks import read_current
from carelake.streaming import refresh
from tests.compare import assert_frames_close

RUN_TS = dt.datetime(2025, 1, 1, 6, tzinfo=dt.timezone.utc)


def land_in_chunks(root, name, chunks, sort_by=None):
    """Split a raw table into ``chunks`` files, in arrival order."""
    table = pq.read_table(table_path(root, name))
    if sort_by:
        table = table.sort_by(sort_by)
    size = -(-table.num_rows // chunks)
    return [table.slice(i * size, size) for i in range(chunks)]


def drop(folder, tables, start):
    for i, t in enumerate(tables):
        pq.write_table(t, f"{folder}/part-{start + i:04d}.parquet")


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    return {k: f"{base}/{k}" for k in ("landing", "sink", "checkpoint")}


def test_staging_stream_resumes_without_loss_or_repeats(spark, sf01, folders):
    os.makedirs(folders["landing"])
    chunks = land_in_chunks(sf01, "visits", 4)

    def stage(df):
        return staging.stg_visits(df, RUN_TS)

    drop(folders["landing"], chunks[:2], 0)
    refresh.stage_file_stream(spark, folders["landing"], VISITS, stage, folders["sink"], folders["checkpoint"], max_files_per_trigger=1)
    drop(folders["landing"], chunks[2:], 2)
    refresh.stage_file_stream(spark, folders["landing"], VISITS, stage, folders["sink"], folders["checkpoint"])
    refresh.stage_file_stream(spark, folders["landing"], VISITS, stage, folders["sink"], folders["checkpoint"])
    batch = staging.stg_visits(spark.read.schema(VISITS).parquet(table_path(sf01, "visits")), RUN_TS)
    assert same_rows(spark.read.parquet(folders["sink"]).select(*batch.columns), batch)


def test_department_counts_continue_after_restart(spark, sf01, folders):
    os.makedirs(folders["landing"])
    chunks = land_in_chunks(sf01, "visits", 3)
    drop(folders["landing"], chunks[:1], 0)
    refresh.department_visit_counts_stream(spark, folders["landing"], folders["sink"], folders["checkpoint"], RUN_TS)
    drop(folders["landing"], chunks[1:], 1)
    refresh.department_visit_counts_stream(spark, folders["landing"], folders["sink"], folders["checkpoint"], RUN_TS)
    staged = staging.stg_visits(spark.read.schema(VISITS).parquet(table_path(sf01, "visits")), RUN_TS)
    expected = refresh.department_visit_counts(staged)
    assert_frames_close(read_current(spark, folders["sink"]).select(*expected.columns), expected)


def test_change_stream_equals_batch_upsert(spark, sf01, folders):
    os.makedirs(folders["landing"])
    chunks = land_in_chunks(sf01, "patient_updates", 4, sort_by="received_at")
    patients = spark.read.parquet(table_path(sf01, "patients"))
    initial = history.with_updated_date(patients).withColumn("change_seq", F.lit(None).cast("bigint"))
    drop(folders["landing"], chunks[:2], 0)
    refresh.apply_change_stream(spark, folders["landing"], PATIENT_UPDATES, initial, folders["sink"], folders["checkpoint"],
                                max_files_per_trigger=1)
    drop(folders["landing"], chunks[2:], 2)
    refresh.apply_change_stream(spark, folders["landing"], PATIENT_UPDATES, initial, folders["sink"], folders["checkpoint"])
    updates = spark.read.schema(PATIENT_UPDATES).parquet(table_path(sf01, "patient_updates"))
    expected = history.upsert(history.with_updated_date(patients), updates)
    got = read_current(spark, folders["sink"]).drop("change_seq")
    assert same_rows(got.select(*expected.columns), expected)


def test_merge_latest_keeps_newer_stored_rows(spark):
    # Made-up stored rows and changes for two patients.
    cols = "patient_id string, v string, updated_date timestamp_ntz, change_seq bigint"
    stored = spark.createDataFrame([("A", "new", dt.datetime(2024, 5, 1), 9), ("B", "old", None, None)], cols)
    late = spark.createDataFrame([("A", "late", dt.datetime(2024, 4, 1), 10), ("B", "b1", dt.datetime(2024, 1, 1), 1),
                                  ("B", "b2", dt.datetime(2024, 1, 1), 2)], cols)
    got = {r["patient_id"]: r["v"] for r in refresh.merge_latest(stored, late).collect()}
    assert got == {"A": "new", "B": "b2"}


def test_merge_latest_keeps_repeats_and_null_keys(spark):
    # Made-up table: a NULL id, an untouched repeated id and a repeated id that changes.
    cols = "patient_id string, v string, updated_date timestamp_ntz, change_seq bigint"
    stored = spark.createDataFrame(
        [(None, "n", None, None), (None, "n", None, None), ("C", "c", None, None), ("C", "c", None, None),
         ("D", "d", None, None), ("D", "d2", None, None)],
        cols,
    )
    changes = spark.createDataFrame([("D", "new", dt.datetime(2024, 1, 1), 1)], cols)
    got = sorted((r["patient_id"] or "", r["v"]) for r in refresh.merge_latest(stored, changes).collect())
    assert got == [("", "n"), ("", "n"), ("C", "c"), ("C", "c"), ("D", "new")]
