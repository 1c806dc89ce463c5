"""Incremental loads, keyed upserts and type-2 history from a change feed.

All operators are pure: they take the current table and a batch of changes
and return the next table, which the caller stores as a new version. Ties
are broken by a sequence column, so every result is reproducible when a
lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake import functions as R
from carelake.schemas import PATIENT_COLUMNS


def incremental_rows(source: DataFrame, target: DataFrame | None, ts_col: str = "updated_date") -> DataFrame:
    """Source rows strictly newer than the newest ``ts_col`` already in ``target``.

    Rows equal to that maximum, and late rows stamped before it, are not
    returned. A missing or empty target is a first run: every row returns.
    The maximum is a scalar subquery evaluated once, not a join.
    """
    if target is None:
        return source
    loaded_max = target.select(F.max(ts_col)).scalar()
    return source.where(loaded_max.isNull() | (F.col(ts_col) > loaded_max))


def latest_per_key(changes: DataFrame, key: str, order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key`` (exact repeats count once).

    ``max_by`` over a struct is an ordinary aggregate: partial results merge
    map-side, so a key with millions of changes shuffles one row per task.
    """
    keep = [c for c in (keep or changes.columns) if c != key]
    best = F.max_by(F.struct(*keep), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy(key).agg(best.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in keep])


def _assert_same_schema(target: DataFrame, payload: DataFrame) -> None:
    want = {f.name: f.dataType for f in target.schema.fields}
    got = {f.name: f.dataType for f in payload.schema.fields}
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(c for c in set(want) & set(got) if want[c] != got[c])
        raise ValueError(
            f"change batch does not match the target schema: missing {missing}, extra {extra}, retyped {retyped}"
        )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str = "patient_id",
    order: Sequence[str] = ("updated_date", "change_seq"),
    metadata: Sequence[str] = ("change_seq", "received_at"),
) -> DataFrame:
    """Replace target rows whose key changed and insert new keys; keep the rest.

    ``changes`` is reduced to its latest row per key (greatest ``order``).
    Its columns other than ``metadata`` must equal the target's in name and
    type, or the batch is refused. A key present several times in the target
    is replaced by a single row; target rows with a NULL key never match and
    are kept. Applying the same changes twice gives the same table.
    """
    payload = changes.drop(*[c for c in metadata if c in changes.columns])
    _assert_same_schema(target, payload)
    latest = latest_per_key(changes, key, list(order), keep=payload.columns)
    kept = target.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def with_updated_date(patients: DataFrame) -> DataFrame:
    """The patient table as an upsert target: its columns plus an empty ``updated_date``."""
    return patients.select(*PATIENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("updated_date"))


def snapshot(
    changes: DataFrame,
    history: DataFrame | None = None,
    key: str = "patient_id",
    attributes: Sequence[str] = PATIENT_COLUMNS,
    updated_at: str = "updated_date",
    sequence: str = "change_seq",
    batch: Column | None = None,
) -> DataFrame:
    """Type-2 history: apply change batches in order to an existing history.

    Batches default to the UTC calendar date of ``received_at``. Within a
    batch only the latest change per key counts (greatest ``updated_at``,
    then ``sequence``). A change opens a version when the key has none open,
    or when it is strictly later than the open version's ``valid_from`` (the
    open version then closes at this ``updated_at``); late or tied changes
    are ignored. Keys absent from the changes keep their open version, and
    replaying an applied batch changes nothing.

    Applying many batches at once is equivalent to applying them one by
    one: a change is accepted exactly when it is later than every earlier
    accepted change, i.e. than the running maximum over earlier batches. The
    running maximum is a window over one row per (key, batch), so a key's
    window holds at most one row per day of feed.

    Output: the attributes, ``valid_from``, ``valid_to`` (NULL while open) and
    ``is_current``.
    """
    batch = R.utc_date("received_at") if batch is None else batch
    attrs = [c for c in attributes if c != key]
    per_batch = (
        changes.withColumn("_batch", batch)
        .groupBy(key, "_batch")
        .agg(F.max_by(F.struct(*attrs, updated_at), F.struct(updated_at, sequence)).alias("_c"))
        .select(key, "_batch", *[F.col(f"_c.{c}").alias(c) for c in attrs], F.col(f"_c.{updated_at}").alias(updated_at))
    )
    if history is not None:
        open_from = history.where(F.col("valid_to").isNull()).groupBy(key).agg(F.max("valid_from").alias("_open_from"))
        per_batch = per_batch.join(open_from, key, "left")
    else:
        per_batch = per_batch.withColumn("_open_from", F.lit(None).cast("timestamp_ntz"))
    w = Window.partitionBy(key).orderBy("_batch")
    earlier_max = F.max(updated_at).over(w.rowsBetween(Window.unboundedPreceding, -1))
    floor = F.greatest(earlier_max, F.col("_open_from"))
    accepted = per_batch.withColumn("_floor", floor).where(F.col("_floor").isNull() | (F.col(updated_at) > F.col("_floor")))
    by_start = Window.partitionBy(key).orderBy(updated_at)
    new_versions = accepted.select(
        key,
        *attrs,
        F.col(updated_at).alias("valid_from"),
        F.lead(updated_at).over(by_start).alias("valid_to"),
    )
    columns = [key, *attrs, "valid_from", "valid_to"]
    if history is None:
        versions = new_versions
    else:
        first_new = accepted.groupBy(key).agg(F.min(updated_at).alias("_first_new"))
        closed = history.join(first_new, key, "left").select(
            key,
            *attrs,
            "valid_from",
            F.when(F.col("valid_to").isNull(), F.col("_first_new")).otherwise(F.col("valid_to")).alias("valid_to"),
        )
        versions = closed.unionByName(new_versions.select(*columns))
    return versions.select(*columns, F.col("valid_to").isNull().alias("is_current"))


def attributes_as_of(history: DataFrame, at, key: str = "patient_id", attributes: Sequence[str] = PATIENT_COLUMNS) -> DataFrame:
    """The version of each key valid at ``at``: valid_from <= at < valid_to (or open)."""
    if isinstance(at, Column):
        at_c = at
    else:
        # Built from text so the wall-clock moment never passes through a time zone.
        text = at.isoformat(sep=" ") if hasattr(at, "isoformat") else str(at)
        at_c = F.lit(text).cast("timestamp_ntz")
    return history.where(
        (F.col("valid_from") <= at_c) & (F.col("valid_to").isNull() | (at_c < F.col("valid_to")))
    ).select(*attributes, "valid_from")


def late_changes(
    changes: DataFrame,
    key: str = "patient_id",
    updated_at: str = "updated_date",
    received_at: str = "received_at",
    sequence: str = "change_seq",
) -> DataFrame:
    """Changes that arrived after a newer change of the same key had already arrived.

    A row is late when another row of its key has a strictly greater
    ``updated_at`` and a strictly earlier ``received_at``; these are the rows
    a strict newest-timestamp load skips. Exact repeats count once.
    ``delay_days`` is the whole days from ``updated_at`` (read as UTC) to
    ``received_at``, truncated toward zero.

    The newest change received before each row is found in two levels so
    that no single task holds a busy key's whole feed: a running maximum over
    earlier arrival days (one row per key and day) plus a running maximum
    within the row's own (key, day) slice.
    """
    rows = changes.dropDuplicates([sequence]).withColumn("_day", R.utc_date(received_at))
    per_day = rows.groupBy(key, "_day").agg(F.max(updated_at).alias("_day_max"))
    by_day = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select(key, "_day", F.max("_day_max").over(by_day).alias("_before_day"))
    in_day = (
        Window.partitionBy(key, "_day")
        .orderBy(F.unix_micros(F.col(received_at)))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = rows.withColumn("_earlier_same_day", F.max(updated_at).over(in_day)).join(before_day, [key, "_day"])
    newest_seen = F.greatest(F.col("_before_day"), F.col("_earlier_same_day"))
    delay = (F.unix_micros(F.col(received_at)) - F.unix_micros(R.utc_instant(updated_at))) / F.lit(86_400_000_000)
    return seen.where(newest_seen > F.col(updated_at)).select(
        sequence, key, updated_at, received_at, delay.cast("bigint").alias("delay_days")
    )
