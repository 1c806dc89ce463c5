"""The nightly batch: load, stage, build marts, store, check.

Steps run in a fixed order and the first one that raises stops the build.
Marts read the stored staged tables, never the raw ones. The quality suite reads
every raw and stored table once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import marts, quality, staging
from carelake.plans.inputs import Clock
from carelake.plans.staging_jobs import store_staged
from carelake.sources.raw import read_raw
from carelake.sources.sinks import publish_view, read_current, write_table
from carelake.sources.storage import lasting_folder

log = logging.getLogger(__name__)

STAGED = ("stg_patients", "stg_visits", "stg_lab_results")
MARTS = ("patient_summary", "department_metrics")


class BuildStepFailed(RuntimeError):
    """A step of the build raised; later steps did not run."""


def _step(name: str, fn: Callable[[], object]):
    log.info("build step %s", name)
    try:
        return fn()
    except Exception as exc:
        raise BuildStepFailed(f"build stopped at step {name!r}: {exc}") from exc


def build_all(
    spark: SparkSession,
    raw_root: str,
    namespace: str,
    clock: Clock | None = None,
    fail_on_check_failure: bool = False,
) -> DataFrame:
    """Run the whole nightly build into ``namespace``; return the stored tables' row counts.

    Ages and audit columns follow ``clock``, by default the current time.

    Each table is stored as a new version of ``{namespace}/{table}``, so a
    rerun replaces every table for readers and never appends. Raw rows that
    staging drops are quarantined in ``{namespace}/rejected_rows``. The quality
    report is stored as ``{namespace}/quality_report``; with
    ``fail_on_check_failure`` a failing check stops the build after the
    report is recorded. Marts are also published as temporary views.
    """
    clock = clock or Clock.now()
    ns = namespace.rstrip("/")
    raw = _step("load", lambda: {n: read_raw(spark, raw_root, n) for n in ("patients", "visits", "lab_results")})
    staged_frames = {
        "stg_patients": staging.stg_patients(raw["patients"], clock.as_of, clock.run_ts),
        "stg_visits": staging.stg_visits(raw["visits"], clock.run_ts),
        "stg_lab_results": staging.stg_lab_results(raw["lab_results"], clock.as_of, clock.run_ts),
    }
    _step(
        "store rejected_rows",
        lambda: write_table(quality.rejected_staging_rows(raw), f"{ns}/rejected_rows"),
    )
    stored: dict[str, DataFrame] = {}
    for name, df in staged_frames.items():
        columns = df.columns
        _step(f"store {name}", lambda df=df, name=name: store_staged(df, name, f"{ns}/{name}"))
        stored[name] = read_current(spark, f"{ns}/{name}", schema=df.schema).select(*columns)
    p, v, lab = stored["stg_patients"], stored["stg_visits"], stored["stg_lab_results"]
    mart_frames = {
        "patient_summary": marts.patient_summary(p, v, lab),
        "department_metrics": marts.department_metrics(v, lab, clock.run_ts),
    }
    for name, df in mart_frames.items():
        columns = df.columns
        _step(f"store {name}", lambda df=df, name=name: write_table(df, f"{ns}/{name}"))
        stored[name] = read_current(spark, f"{ns}/{name}", schema=df.schema).select(*columns)
        publish_view(stored[name], name)
    suite = dict(raw)
    suite.update(stored)
    report_path = f"{ns}/quality_report"
    _step("quality report", lambda: write_table(quality.quality_report(suite), report_path))
    if fail_on_check_failure:
        failed = read_current(spark, report_path).where(F.col("status") == "fail").count()
        if failed:
            raise BuildStepFailed(f"build stopped at step 'quality report': {failed} checks failed")
    counts = [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in (*STAGED, *MARTS)
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def nightly_build_job(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """The nightly build into its lasting namespace below the shared folder."""
    return build_all(spark, root, lasting_folder(spark, "nightly", root), clock)
