"""Tables for analysts who may not see patient records."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import deidentify
from carelake.plans.inputs import Clock, staged_labs, staged_patients, staged_visits
from carelake.sources.sinks import read_current, write_table
from carelake.sources.storage import lasting_folder


def deidentified_research_extract_job(spark: SparkSession, root: str, secret: bytes | None = None, clock: Clock = Clock()) -> DataFrame:
    """Store de-identified patients, visits and lab results; return the visits.

    The same ``secret`` gives the same keys in every run. It is stored nowhere. Without
    one, a random secret is used once, and later extracts cannot be linked to this one.
    """
    secret = secret or secrets.token_bytes(32)
    folder = lasting_folder(spark, "research", root)
    write_table(deidentify.research_patients(staged_patients(spark, root, clock), secret), f"{folder}/patients")
    write_table(deidentify.research_labs(staged_labs(spark, root, clock), secret), f"{folder}/lab_results")
    write_table(deidentify.research_visits(staged_visits(spark, root, clock), secret), f"{folder}/visits")
    return read_current(spark, f"{folder}/visits")
