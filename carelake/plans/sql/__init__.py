"""Reference SQL (DuckDB dialect) stating what each query returns.

The marts and what rests on them are tested with worked-out rows instead. Each
``<query>.sql`` file in this folder is the final part of a SELECT over
the raw tables registered as views under their names (patients, visits,
lab_results, patient_updates, visit_surveys). ``_staged_tables.sql`` holds
the staged tables as common table expressions; a query file either
starts with a SELECT or continues that list with ``, name AS (...)``. The
statements define each query independently of the Spark code and are used to
test it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL statement for every query file in this folder."""
    folder = resources.files(__name__)
    statements = {}
    for entry in folder.iterdir():
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip()
        joiner = "" if body.startswith(",") else "\n"
    return statements
