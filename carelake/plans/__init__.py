"""End-to-end jobs: each reads a folder of raw Parquet tables and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``patients.parquet``,
``visits.parquet``, ``lab_results.parquet``, ``patient_updates.parquet`` and
``visit_surveys.parquet``. Jobs are lazy unless they must store something
(staged tables, histories, stream output); those write below the session's
shared checkpoint folder and return the stored rows read back.
"""
