"""Clock and staged inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import staging
from carelake.sources.raw import read_raw

# Reporting clock of the jobs, fixed so that a rerun gives the same rows: the date ages and result ages are measured
# against, and the build time stamped into the audit columns.
AS_OF = dt.date(2025, 1, 1)
RUN_TS = dt.datetime(2025, 1, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Clock:
    as_of: dt.date = AS_OF
    run_ts: dt.datetime = RUN_TS

    @classmethod
    def now(cls) -> Clock:
        """The current UTC date and time."""
        run_ts = dt.datetime.now(dt.timezone.utc)
        return cls(run_ts.date(), run_ts)


def staged_patients(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    return staging.stg_patients(read_raw(spark, root, "patients"), clock.as_of, clock.run_ts)


def staged_visits(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    return staging.stg_visits(read_raw(spark, root, "visits"), clock.run_ts)


def staged_labs(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    return staging.stg_lab_results(read_raw(spark, root, "lab_results"), clock.as_of, clock.run_ts)
