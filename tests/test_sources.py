"""CSV loading and versioned table storage, on small extracts written by the tests."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from carelake.schemas import PATIENTS
from carelake.sources import sinks
from carelake.sources.sinks import read_current, write_table

HEADER = ",".join(PATIENTS.fieldNames())


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="carelake-csv-")


def test_rewrite_replaces_for_readers(spark, folder):
    dest = f"{folder}/table"
    write_table(spark.createDataFrame([(1,), (2,)], "x int"), dest)
    write_table(spark.createDataFrame([(3,)], "x int"), dest)
    assert [r["x"] for r in read_current(spark, dest).collect()] == [3]
    assert len([n for n in os.listdir(dest) if n.startswith("v-")]) == 2


def test_a_busy_date_is_split_over_files(spark, folder, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    days = spark.range(1000).selectExpr("date_add(date'2024-01-01', if(id < 700, 0, cast(id % 9 as int))) as day", "id", "cast(id % 50 as string) as patient_id", "1 as _parts")
    version = sinks.write_partitioned(days, f"{folder}/days", "day", cluster_by=["patient_id"])
    files = {name: [f for f in os.listdir(f"{version}/{name}") if f.endswith(".parquet")] for name in os.listdir(version) if name.startswith("day=")}
    assert len(files) == 9 and len(files.pop("day=2024-01-01")) > 3 and {len(f) for f in files.values()} == {1}
    stored = spark.read.schema(days.schema).parquet(version).select(days.columns)
    assert stored.exceptAll(days).isEmpty() and stored.count() == 1000
