"""Find every row about patients who asked to be forgotten."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Erased ids up to this number are sent to every task, so that the tables needn't be shuffled to find them.
SENT_IDS = 2_000_000


def _ids(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).select(key).distinct()


def remaining_rows(tables: Mapping[str, DataFrame], patients: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table that are not about one of the ``patients`` (a column ``patient_id``).

    Rows with a patient count by it alone. Rows without one, and tables without that column, belong to
    the visit or lab result they name if that is erased. ``tables`` must include visits and lab_results.
    """
    listed = _ids(patients, "patient_id")
    if listed.count() <= SENT_IDS:
        listed = F.broadcast(listed)
    unnamed = F.col("patient_id").isNull()
    visits, labs = tables["visits"], tables["lab_results"]
    erased = {"visit_id": _ids(visits.join(listed, "patient_id", "left_semi"), "visit_id")}
    of_visits = labs.where(unnamed).join(erased["visit_id"], "visit_id", "left_semi")
    erased["lab_result_id"] = _ids(labs.join(listed, "patient_id", "left_semi").select("lab_result_id").unionByName(of_visits.select("lab_result_id")), "lab_result_id")

    def unrelated(rows: DataFrame) -> DataFrame:
        for key, ids in erased.items():
            if key in rows.columns:
                rows = rows.join(ids, key, "left_anti")
        return rows

    rest = {}
    for name, rows in tables.items():
        if "patient_id" in rows.columns:
            # Most rows name their patient and need no look at visits and lab results.
            kept = rows.where(~unnamed).join(listed, "patient_id", "left_anti").select(rows.columns).unionByName(unrelated(rows.where(unnamed)).select(rows.columns))
        else:
            kept = unrelated(rows).select(rows.columns)
        rest[name] = kept
    return rest
