"""Landed extracts, builds of what changed, and tables that are released together.

The rows come from the small test tables; changed and deleted ones are made up.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.operators import history
from carelake.plans import erasure_jobs, history_jobs, model_jobs
from carelake.plans.inputs import Clock
from carelake.sources import sinks
from carelake.sources.keyed import KeyedTable
from carelake.sources.raw import read_raw
from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.sinks import write_table
from tests.compare import assert_frames_close

TABLES = ("patients", "visits", "lab_results")
STAMPS = ("created_date", "updated_date")


@pytest.fixture(scope="module")
def raw(spark, data_root):
    """Tables with few days, so that builds are quick."""
    raw = {name: read_raw(spark, f"{data_root}/sf0.001", name) for name in TABLES}
    return raw | {
        "visits": raw["visits"].where("visit_date >= '2024-12-10' or visit_date is null"),
        "lab_results": raw["lab_results"].where("test_date >= '2024-12-10' or test_date is null"),
    }


def day_files(folder):
    return {(part, file) for part, _, files in os.walk(folder) for file in files if file.endswith(".parquet") and "_date=" in part}


def test_rows_are_dealt_to_all_cores_alike(spark, monkeypatch):
    """Five tasks on four cores would take as long as eight."""
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    rows = spark.range(100 * cores + 1).select("id", (F.col("id") % 50).alias("day"))
    assert sinks.cluster_rows(rows, ["day"], ["id"]).rdd.getNumPartitions() == 2 * cores


def write_csv(rows, path, files=1):
    rows.repartition(files).write.csv(str(path), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return str(path)


def test_tables_are_released_together(spark, tmp_path):
    warehouse, one = Warehouse(spark, str(tmp_path)), spark.range(1)
    assert warehouse.tables() == {}
    with pytest.raises(FileNotFoundError):
        warehouse.read("visits")

    def store(name, rows):
        return StoredTable(write_table(rows, f"{tmp_path}/{name}"), ("",), rows.schema)

    warehouse.release({"visits": store("visits", one), "mart": store("mart", one)})
    unreleased = store("visits", spark.range(5))
    assert warehouse.read("visits").count() == 1
    warehouse.release({"visits": unreleased, "empty": StoredTable("none", (), one.schema)}, dropped=["mart"])
    assert {name: warehouse.read(name).count() for name in warehouse.tables()} == {"visits": 5, "empty": 0}


def folder_with(spark, data_root, tmp_path, name, rows):
    """A folder of raw tables in which table ``name`` has the given rows."""
    root = tmp_path / "tables"
    root.mkdir(exist_ok=True)
    for table in ("visits", "lab_results", "patient_updates"):
        if table != name and not (root / f"{table}.parquet").exists():
            os.symlink(f"{data_root}/sf0.001/{table}.parquet", root / f"{table}.parquet")
    rows.write.parquet(f"{root}/{name}.parquet", mode="append")
    return str(root)


def test_the_history_grows_with_the_feed(spark, data_root, tmp_path):
    updates = read_raw(spark, f"{data_root}/sf0.001", "patient_updates")
    once = history_jobs.update_patient_history(spark, str(tmp_path / "once"), updates)
    early = F.col("received_at") < dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    root = folder_with(spark, data_root, tmp_path, "patient_updates", updates.where(early))
    before = history_jobs.snapshot_patients_job(spark, root)
    assert 0 < before.count() < once.count()
    closed = {file for file in before.inputFiles() if "is_current=false" in file}
    folder_with(spark, data_root, tmp_path, "patient_updates", updates.where(~early))
    after = history_jobs.snapshot_patients_job(spark, root)
    assert_frames_close(after, once)
    assert closed < set(after.inputFiles())

    # Reading the history at a moment writes nothing while the feed is the same.
    files = after.inputFiles()
    assert history_jobs.patient_attributes_as_of_job(spark, root).count() > 0
    assert sorted(history_jobs.snapshot_patients_job(spark, root).inputFiles()) == sorted(files)


def test_a_date_range_sees_visits_that_came_later(spark, data_root, tmp_path):
    visits = read_raw(spark, f"{data_root}/sf0.001", "visits").where("visit_date between '2024-01-01' and '2024-06-30' and visit_id is not null and patient_id is not null")
    root = folder_with(spark, data_root, tmp_path, "visits", visits.where("visit_date < '2024-02-01'"))
    count = lambda: model_jobs.department_metrics_in_range_job(spark, root).agg(F.sum("total_visits")).first()[0]
    assert count() == visits.where("visit_date < '2024-02-01'").count()
    folder_with(spark, data_root, tmp_path, "visits", visits.where("visit_date >= '2024-02-01'"))
    assert count() == visits.count()


def test_erased_patients_are_nowhere(spark, data_root, tmp_path):
    """Made-up requests of three patients; a second erasure finds nothing more."""
    root, target = tmp_path / "tables", str(tmp_path / "erased")
    root.mkdir()
    for name in erasure_jobs.TABLES:
        rows = read_raw(spark, f"{data_root}/sf0.001", name)
        date = {"visits": "visit_date", "lab_results": "test_date"}.get(name)
        (rows.where(F.col(date) >= "2024-12-10") if date else rows).write.parquet(f"{root}/{name}.parquet")
    asked = read_raw(spark, str(root), "visits").where("patient_id is not null").groupBy("patient_id").count().orderBy(F.desc("count"), "patient_id").limit(3)
    ids = [r.patient_id for r in asked.collect()]
    report = {r.table_name: r.rows_erased for r in erasure_jobs.erase_patients(spark, str(root), asked, target, Clock()).collect()}
    assert report["patients"] >= 1 and report["visits"] >= 3
    warehouse = Warehouse(spark, f"{target}/warehouse")
    history = history_jobs.update_patient_history(spark, f"{target}/history", read_raw(spark, f"{target}/raw", "patient_updates"))
    for rows in [*(warehouse.read(name) for name in warehouse.tables()), *(read_raw(spark, f"{target}/raw", name) for name in erasure_jobs.TABLES), history]:
        assert "patient_id" not in rows.columns or rows.where(F.col("patient_id").isin(ids)).isEmpty()
    again = erasure_jobs.erase_patients(spark, f"{target}/raw", asked, str(tmp_path / "again"), Clock())
    assert {r.rows_erased for r in again.collect()} == {0}


def test_ten_changed_patients_rewrite_ten_buckets_at_most(spark, data_root, tmp_path):
    patients = history.with_updated_date(read_raw(spark, f"{data_root}/sf0.01", "patients"))
    updates = read_raw(spark, f"{data_root}/sf0.01", "patient_updates").where("patient_id is not null")
    few = updates.join(updates.select("patient_id").distinct().orderBy("patient_id").limit(10), "patient_id", "left_semi")
    table = KeyedTable(spark, str(tmp_path / "patients"), "patient_id")
    table.create(patients)
    files = set(table.read().inputFiles())
    assert 1 <= history_jobs.merge_patient_changes(table, few) <= 10
    assert len(files - set(table.read().inputFiles())) <= 10
    assert_frames_close(table.read(), history.upsert(patients, few))
    now = table.read().inputFiles()
    assert history_jobs.merge_patient_changes(table, few) == 0 and table.read().inputFiles() == now
    with pytest.raises(ValueError):
        history_jobs.merge_patient_changes(table, few.drop("city"))
