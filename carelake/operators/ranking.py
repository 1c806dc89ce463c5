"""Global row positions without moving every row into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.storage import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add ``position`` = 1, 2, ... following ``order``, computed in parallel.

    Rows are range-partitioned on the order, so each task holds one
    contiguous slice of the ordering (equal keys never straddle two slices).
    The checkpoint pins those slices, the rows per slice (one small row per
    partition) give each slice its starting offset, and each slice numbers
    its own rows. ``order`` must be a total order for the positions to be
    reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per slice: bounded by the partition count, so ordering them
    # in a single task is safe.
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_slice",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_offset"),
        )
    )
    in_slice = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    numbered = sliced.join(F.broadcast(offsets), "_slice").select(
        (F.col("_offset") + in_slice).cast("bigint").alias(position), *df.columns
    )
    return numbered
