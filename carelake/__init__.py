"""Clinical analytics on Apache Spark.

Raw patient, visit and laboratory extracts are loaded as typed tables, cleaned
into staged tables, rolled up into per-patient and per-department marts, checked
for data quality, kept current from change feeds and summarised for dashboards.
Every step is a lazy DataFrame transformation built from Spark's own
expressions, so Catalyst prunes, pushes down and plans the work.

Layout:
    functions   Column -> Column rules (cleaning, classification, arithmetic)
    sources     readers and writers for raw extracts and stored tables
    operators   DataFrame -> DataFrame building blocks (staging, marts, checks,
                reports, history)
    streaming   file-stream refreshes and continuously maintained tables
    plans       end-to-end jobs that read a folder of raw tables
"""

__version__ = "0.1.0"
