"""User-defined models and report filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import daily_parts, marts, reports
from carelake.plans.incremental import department_metrics_of
from carelake.plans.inputs import Clock, staged_labs, staged_patients, staged_visits
from carelake.plans.staging_jobs import store_staged
from carelake.sources.raw import raw_version, read_raw
from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.sinks import read_current, write_table
from carelake.sources.storage import lasting_folder, shared_folder


def custom_model(spark: SparkSession, query: str, tables: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Run a user's SELECT over named tables and store the result as a new table version.

    Tables are referenced in the query as ``{name}``; they are bound as
    DataFrames, so no global view is registered and Catalyst optimises the
    query together with the tables' own plans.
    """
    result = spark.sql(query, **tables)
    write_table(result, dest)
    return read_current(spark, dest)


# An example user model: completed-visit revenue and lab volume per age group and care category.
EXAMPLE_MODEL = """
SELECT p.age_group,
       v.care_category,
       count(*)                AS visits,
       count(DISTINCT v.patient_id) AS patients,
       sum(v.visit_cost)       AS revenue,
       sum(coalesce(l.lab_tests, 0)) AS lab_tests
FROM {stg_visits} v
JOIN (SELECT patient_id, min(age_group) AS age_group FROM {stg_patients} GROUP BY patient_id) p ON p.patient_id = v.patient_id
LEFT JOIN (SELECT visit_id, count(*) AS lab_tests FROM {stg_lab_results} GROUP BY visit_id) l
       ON l.visit_id = v.visit_id
WHERE v.visit_status = 'Completed'
GROUP BY p.age_group, v.care_category
"""


def custom_model_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Run the example model over the staged tables and store it."""
    tables = {
        "patients": read_raw(spark, root, "patients"),
        "visits": read_raw(spark, root, "visits"),
        "lab_results": read_raw(spark, root, "lab_results"),
        "stg_patients": staged_patients(spark, root, clock),
        "stg_visits": staged_visits(spark, root, clock),
        "stg_lab_results": staged_labs(spark, root, clock),
    }
    return custom_model(spark, EXAMPLE_MODEL, tables, shared_folder(spark, "custom_model"))


def department_metrics_in_range(
    spark: SparkSession, stored_visits: str, labs: DataFrame, start, end, run_ts, visit_schema=None
) -> DataFrame:
    """The department mart over visits dated ``start``..``end`` from a date-partitioned store.

    The range filter on the partition column prunes whole date folders
    before any file is read; labs reach departments only through the
    remaining visits.
    """
    visits = read_current(spark, stored_visits, schema=visit_schema)
    if visit_schema is not None:
        visits = visits.select(*visit_schema.fieldNames())
    return marts.department_metrics(reports.filter_date_range(visits, "visit_date", start, end), labs, run_ts)


def department_metrics_in_range_job(
    spark: SparkSession, root: str, clock: Clock = Clock(), start="2024-01-01", end="2024-06-30"
) -> DataFrame:
    """Department mart for visits in the first half of 2024, from the partitioned staged visits.

    The visits are stored by date once and again whenever the raw table has changed.
    """
    visits = staged_visits(spark, root, clock)
    path = lasting_folder(spark, "stg_visits", root)
    warehouse, version = Warehouse(spark, path), raw_version(spark, root, "visits")
    stored = warehouse.tables().get("stg_visits")
    if stored is None or stored.made_from != version:
        warehouse.release({"stg_visits": StoredTable(store_staged(visits, "stg_visits", path), ("",), visits.schema, version)})
    return department_metrics_in_range(
        spark, path, staged_labs(spark, root, clock), start, end, clock.run_ts, visit_schema=visits.schema
    )


def department_metrics_from_daily_parts_job(
    spark: SparkSession, root: str, clock: Clock = Clock(), start="2024-01-01", end="2024-06-30"
) -> DataFrame:
    """The same mart as ``department_metrics_in_range_job``, put together from daily partial results.

    The parts are stored once and again whenever the raw visits or lab results have changed; any
    other range is answered from them without reading a visit.
    """
    warehouse = Warehouse(spark, lasting_folder(spark, "department_parts", root))
    version = " ".join(raw_version(spark, root, name) for name in ("visits", "lab_results"))
    if any(table.made_from != version for table in warehouse.tables().values()) or not warehouse.tables():
        parts = daily_parts.department_parts(staged_visits(spark, root, clock), staged_labs(spark, root, clock))
        warehouse.release({name: StoredTable(write_table(part, f"{warehouse.folder}/{name}"), ("",), part.schema, version) for name, part in parts.items()})
    return department_metrics_of(warehouse, clock.run_ts, start, end)
