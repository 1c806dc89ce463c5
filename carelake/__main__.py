"""Command line: run the nightly build, or any job, against a folder of raw tables.

    python -m carelake nightly RAW_ROOT NAMESPACE [--as-of DATE] [--run-ts TIME]
    python -m carelake refresh RAW_ROOT WAREHOUSE [--land TABLE=CSV ...]
    python -m carelake run JOB RAW_ROOT [--out PATH] [--show N]
    python -m carelake list
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession

_JOB_MODULES = [
    "carelake.plans.staging_jobs",
    "carelake.plans.mart_jobs",
    "carelake.plans.report_jobs",
    "carelake.plans.quality_jobs",
    "carelake.plans.history_jobs",
    "carelake.plans.stream_jobs",
    "carelake.plans.model_jobs",
    "carelake.plans.erasure_jobs",
    "carelake.plans.clinic_jobs",
    "carelake.plans.research_jobs",
    "carelake.plans.risk_jobs",
    "carelake.plans.nightly",
]


def jobs() -> dict:
    """Every ``<name>_job(spark, root)`` function of the plans package, by name."""
    found = {}
    for module_name in _JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module_name:
                found[name[: -len("_job")]] = fn
    return found


def _utc(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time.replace(tzinfo=dt.timezone.utc) if time.tzinfo is None else time.astimezone(dt.timezone.utc)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("nightly", help="load, stage, build marts, store and check")
    build.add_argument("raw_root")
    build.add_argument("namespace")
    build.add_argument("--as-of", type=dt.date.fromisoformat, help="date that ages are measured against (default: the date of --run-ts)")
    build.add_argument("--run-ts", type=_utc, help="build time for the audit columns, UTC unless it has an offset (default: now)")
    refresh = sub.add_parser("refresh", help="write the days that changed and bring the marts up to date")
    refresh.add_argument("raw_root")
    refresh.add_argument("warehouse")
    refresh.add_argument("--land", nargs="+", default=[], metavar="TABLE=CSV", help="first land these extracts below RAW_ROOT")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("raw_root")
    run.add_argument("--out", help="store the result as a new version of this table")
    run.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    spark = SparkSession.builder.appName("carelake").getOrCreate()
    if args.command == "nightly":
        from carelake.plans.inputs import Clock
        from carelake.plans.nightly import build_all

        run_ts = args.run_ts or Clock.now().run_ts
        build_all(spark, args.raw_root, args.namespace, Clock(args.as_of or run_ts.date(), run_ts)).show()
        return
    if args.command == "refresh":
        from carelake.plans.incremental import refresh_warehouse
        from carelake.plans.ingest import ingest_extracts
        from carelake.sources.raw import read_raw

        if args.land:
            ingest_extracts(spark, dict(extract.split("=", 1) for extract in args.land), args.raw_root).show()
        raw = {name: read_raw(spark, args.raw_root, name) for name in ("patients", "visits", "lab_results")}
        print("refreshed" if refresh_warehouse(spark, raw, args.warehouse) else "nothing changed")
        return
    result = jobs()[args.job](spark, args.raw_root)
    if args.out:
        from carelake.sources.sinks import write_table

        print(write_table(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
