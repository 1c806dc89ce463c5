"""Data-quality checks.

A check returns its violations as a DataFrame and passes when that is
empty. ``quality_report`` counts the violations of a whole suite and gives
each check a pass/fail status.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.staging import REQUIRED_FIELDS, rejected_rows


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Single checks ---------------------------------------------------------------------


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their row counts (``occurrences``)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field`` value.

    Orphan keys are found first on distinct keys (a hot child key is one
    row after map-side aggregation), then the child rows are semi-joined to
    that usually small key set. Adaptive execution broadcasts the key set
    once it has measured it as small, so valid hot keys never shuffle row by
    row; a large key set falls back to a sort-merge join with skew splitting.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_parent_key")).distinct()
    rows = child.where(F.col(column).isNotNull())
    orphan_keys = (
        rows.select(F.col(column).alias("_child_key"))
        .distinct()
        .join(keys, F.col("_child_key") == F.col("_parent_key"), "left_anti")
    )
    return rows.join(orphan_keys, F.col(column) == F.col("_child_key"), "left_semi")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_rule(df: DataFrame, violation: Column) -> DataFrame:
    """Rows for which the business rule ``violation`` is true (NULL is not a violation)."""
    return df.where(violation)


def invalid_ages(patients: DataFrame, low: int = 0, high: int = 150) -> DataFrame:
    """Staged patients whose age lies below ``low`` or above ``high``; a NULL age passes."""
    return patients.where((F.col("age") < low) | (F.col("age") > high)).select("patient_id", "date_of_birth", "age")


# Staged-visit business rules: rule name and the SQL predicate that is true on a violation.
VISIT_RULES = {
    "coverage_exceeds_cost": "insurance_coverage > visit_cost",
    "negative_cost": "visit_cost < 0",
    "negative_duration": "duration_minutes < 0",
    "followup_before_visit": "follow_up_date < visit_date",
}


def rule_violations(visits: DataFrame, rules: Mapping[str, str | Column] | None = None) -> DataFrame:
    """One row per (visit row, violated rule), in one pass over the visits.

    A rule is a SQL predicate (text or Column); a NULL outcome is no violation.
    """
    rules = dict(VISIT_RULES if rules is None else rules)
    preds = {name: F.expr(p) if isinstance(p, str) else p for name, p in rules.items()}
    broken = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in preds.items()]),
        lambda x: x.isNotNull(),
    )
    return visits.select("visit_id", F.explode(broken).alias("rule"))


# Raw-extract profiles ------------------------------------------------------------------

# Primary key of each raw extract.
RAW_KEYS = {"patients": "patient_id", "visits": "visit_id", "lab_results": "lab_result_id"}

# Coded columns and their accepted values (exact, case- and space-sensitive).
ACCEPTED_VALUES = {
    ("visits", "visit_type"): ["Emergency", "Urgent", "Routine", "Follow-up"],
    ("visits", "visit_status"): ["Completed", "Cancelled", "Scheduled"],
    ("lab_results", "test_type"): ["Numeric", "Text", "Imaging"],
    ("lab_results", "result_interpretation"): [
        "High",
        "Elevated",
        "Above Normal",
        "Low",
        "Decreased",
        "Below Normal",
        "Normal",
        "Within Range",
    ],
}

# Foreign keys of the raw extracts: child table, column, parent table, parent column.
RAW_RELATIONS = [
    ("visits", "patient_id", "patients", "patient_id"),
    ("lab_results", "patient_id", "patients", "patient_id"),
    ("lab_results", "visit_id", "visits", "visit_id"),
]


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = RAW_KEYS) -> DataFrame:
    """Key values occurring in two or more rows of each table."""
    return _union_all(
        check_unique(tables[name], key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences"
        )
        for name, key in keys.items()
    )


def orphan_references(tables: Mapping[str, DataFrame], relations=RAW_RELATIONS) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value, one row per child row and relation."""
    return _union_all(
        check_relationship(tables[child], column, tables[parent], field).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(RAW_KEYS[child]).cast("string").alias("record_id"),
            F.col(column).cast("string").alias("missing_value"),
        )
        for child, column, parent, field in relations
    )


def unaccepted_values(tables: Mapping[str, DataFrame], accepted=ACCEPTED_VALUES) -> DataFrame:
    """Counts of non-NULL values outside the accepted lists, one scan per table.

    The coded columns of a table are unpivoted into (column_name, value)
    pairs, filtered against their lists and counted together.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in accepted:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        pairs = tables[table].select(*columns).unpivot([], columns, "column_name", "value")
        outside = reduce(
            lambda a, b: a | b,
            [(F.col("column_name") == c) & ~F.col("value").isin(*accepted[(table, c)]) for c in columns],
        )
        frames.append(
            pairs.where(F.col("value").isNotNull() & outside)
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences")
        )
    return _union_all(frames)


def rejected_staging_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows that staging drops, naming the missing required fields."""
    return _union_all(rejected_rows(tables[name], name) for name in REQUIRED_FIELDS)


def _comparable_text(field: T.StructField) -> Column:
    """A string that is equal for two values exactly when the values are equal."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 equals 0.0
    elif isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)  # instants, independent of the session time zone
    return c.cast("string")


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: each value as text after its length, so that no two different rows are written alike."""
    texts = [_comparable_text(field) for field in df.schema.fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]), 256))


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and ``distinct_rows`` (all columns, NULL equal to NULL).

    Rows are counted per SHA-256 digest, which no two different texts are known to share. The
    table is read once, and 32 bytes per row are shuffled instead of whole rows, whatever
    the number of repeats.
    """
    return df.groupBy(_row_digest(df)).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows distinct over all columns (NULL equals NULL) and repeats."""
    return _union_all(
        count_distinct_rows(df).select(
            F.lit(name).alias("table_name"),
            "total_rows",
            "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        )
        for name, df in tables.items()
    )


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs and exact distinct non-NULL values.

    Each table is unpivoted once into (column_name, value) pairs and counted
    per pair, which the map side pre-aggregates; a second aggregation per
    column then reads one row per distinct value. One scan per table covers
    all its columns, with no per-column distinct expansion.
    """
    frames = []
    for name, df in tables.items():
        texts = df.select(*[_comparable_text(f).alias(f.name) for f in df.schema.fields])
        per_value = (
            texts.unpivot([], texts.columns, "column_name", "value")
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        # One zero-count row per column (from the schema, not the data) so an
        # empty table still reports every column with zero counts.
        every_column = df.sparkSession.createDataFrame(
            [(c, None, 0) for c in texts.columns], "column_name string, value string, _n bigint"
        )
        per_value = per_value.unionByName(every_column)
        frames.append(
            per_value.groupBy("column_name").agg(
                F.sum("_n").cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count")
        )
    return _union_all(frames)


# Suites --------------------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``test`` is 'unique', 'not_null', 'relationships' (with the parent's model and
    column), 'accepted_values' (with ``values``) or 'rule'. A rule's ``predicate`` is SQL
    that is true on a violation, and ``column_name`` its name; without a predicate the
    name itself is the SQL.
    """

    model: str
    column_name: str
    test: str
    parent_model: str | None = None
    parent_column: str | None = None
    values: tuple[str, ...] = ()
    predicate: str | None = None


def _layer_checks(prefix: str) -> list[Check]:
    p, v, lab = f"{prefix}patients", f"{prefix}visits", f"{prefix}lab_results"
    return [
        Check(p, "patient_id", "unique"),
        Check(p, "patient_id", "not_null"),
        Check(v, "visit_id", "unique"),
        Check(v, "visit_id", "not_null"),
        Check(v, "patient_id", "not_null"),
        Check(v, "patient_id", "relationships", p, "patient_id"),
        Check(lab, "lab_result_id", "unique"),
        Check(lab, "lab_result_id", "not_null"),
        Check(lab, "patient_id", "not_null"),
        Check(lab, "patient_id", "relationships", p, "patient_id"),
        Check(lab, "visit_id", "relationships", v, "visit_id"),
    ]


# The declared suite: keys and references on the raw and staged tables, keys on the marts.
CLINICAL_CHECKS = (
    _layer_checks("")
    + _layer_checks("stg_")
    + [
        Check("patient_summary", "patient_id", "unique"),
        Check("patient_summary", "patient_id", "not_null"),
        Check("department_metrics", "department", "unique"),
        Check("department_metrics", "department", "not_null"),
    ]
)

# The declared suite with the accepted values of coded columns and the business rules.
FULL_SUITE = (
    CLINICAL_CHECKS
    + [Check(table, column, "accepted_values", values=tuple(values)) for (table, column), values in ACCEPTED_VALUES.items()]
    + [Check("stg_visits", name, "rule", predicate=predicate) for name, predicate in VISIT_RULES.items()]
    + [Check("stg_patients", "valid_age", "rule", predicate="age < 0 or age > 150")]
)


#: Tests whose values are keys: about as many as rows, and compared with those of other tables.
KEY_TESTS = ("unique", "not_null", "relationships")


def _related(checks: Sequence[Check]) -> list[list[tuple[str, str]]]:
    """The checked columns as (model, column or predicate), with those that refer to each other in one group."""
    groups: list[list[tuple[str, str]]] = []
    for check in checks:
        columns = [(check.model, check.predicate or check.column_name)]
        if check.test == "relationships":
            columns.append((check.parent_model, check.parent_column))
        met = [group for group in groups if any(column in group for column in columns)]
        groups = [group for group in groups if group not in met] + [list(dict.fromkeys([*(c for group in met for c in group), *columns]))]
    return groups


def _failures(check: Check, rows: Column, parents: Column | None) -> Column:
    """What a value that occurs in ``rows`` rows of the checked column, and ``parents`` of its parent, adds to the failures."""
    value = F.col("_value")
    if check.test == "unique":
        return F.when(value.isNotNull() & (rows > 1), F.lit(1).cast("bigint"))
    if check.test == "not_null":
        return F.when(value.isNull(), rows)
    if check.test == "relationships":
        return F.when(value.isNotNull() & (parents == 0), rows)
    if check.test == "accepted_values":
        return F.when(~value.isin(*check.values) & (rows > 0), F.lit(1).cast("bigint"))
    if check.test == "rule":
        return F.when(value == "true", rows)
    raise ValueError(f"unknown test {check.test!r}")


def _count_failures(tables: Mapping[str, DataFrame], checks: Mapping[int, Check], deal: bool) -> DataFrame:
    """``(_check, failures)`` for the numbered ``checks``, reading each of their tables once.

    All columns are counted together, as text, which keeps equality for the key types used. A value has one
    count per column of its group, so that parents and children meet without a join.
    """
    groups = _related(list(checks.values()))
    place = {column: (group, slot) for group, columns in enumerate(groups) for slot, column in enumerate(columns)}
    models: dict[str, list[str]] = {}
    for model, column in place:
        models.setdefault(model, []).append(column)
    values = _union_all(
        tables[model].select(*[F.expr(column).cast("string").alias(f"_{i}") for i, column in enumerate(columns)]).select(
            F.stack(F.lit(len(columns)), *[x for i, column in enumerate(columns) for x in (*map(F.lit, place[model, column]), F.col(f"_{i}"))])
            .alias("_group", "_slot", "_value"))
        for model, columns in models.items()
    )
    keys = ["_group", "_value"]
    if deal:
        # Hardly any key repeats within a task, so counting before the shuffle would only hold all of them in memory. A
        # fixed number of partitions keeps each small. Missing keys can be very many and are counted in several of them.
        partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys.append("_spread")
        spread = F.when(F.col("_value").isNull(), F.monotonically_increasing_id() % partitions).otherwise(F.lit(0).cast("bigint"))
        values = values.withColumn("_spread", spread).repartition(partitions, *keys)
    counts = values.groupBy(*keys).agg(*[F.count_if(F.col("_slot") == slot).alias(f"_rows_{slot}") for slot in range(max(map(len, groups)))])
    found = {}
    for i, check in checks.items():
        group, slot = place[check.model, check.predicate or check.column_name]
        parents = F.col(f"_rows_{place[check.parent_model, check.parent_column][1]}") if check.test == "relationships" else None
        found[i] = F.sum(F.when(F.col("_group") == group, _failures(check, F.col(f"_rows_{slot}"), parents)))
    totals = counts.agg(*[total.alias(f"_{i}") for i, total in found.items()])
    return totals.select(F.stack(F.lit(len(found)), *[x for i in found for x in (F.lit(i), F.coalesce(f"_{i}", F.lit(0).cast("bigint")))]).alias("_check", "failures"))


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = CLINICAL_CHECKS) -> DataFrame:
    """Failures and status ('pass' or 'fail') for each check of a suite.

    failures: for unique, distinct non-NULL values seen more than once; for
    not_null, NULL rows; for relationships, child rows with a non-NULL key
    matching no parent; for accepted_values, distinct non-NULL values outside the
    list; for rule, rows that break it.

    Each table is read once for all checks of its keys, and once for those of coded values and rules, which
    have few different values and are counted before the shuffle.
    """
    numbered = dict(enumerate(checks))
    kinds = {deal: {i: check for i, check in numbered.items() if (check.test in KEY_TESTS) == deal} for deal in (True, False)}
    totals = _union_all(_count_failures(tables, some, deal) for deal, some in kinds.items() if some)
    declared = F.array(*[F.struct(F.lit(c.model).alias("model"), F.lit(c.column_name).alias("column_name"), F.lit(c.test).alias("test")) for c in checks])
    return totals.withColumn("_declared", declared[F.col("_check")]).select(
        "_declared.model",
        "_declared.column_name",
        "_declared.test",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
