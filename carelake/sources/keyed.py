"""A stored table of which a change rewrites only the part that it touches."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.storage import is_directory


class KeyedTable:
    """Rows dealt into hash ``buckets`` of their ``key``, one folder per bucket.

    Choose the number of buckets once, so that a bucket has a few hundred megabytes; it can't change
    later. Rows without key share a bucket. Readers see a change completely or not at all, and a
    change that failed half-way leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 64):
        self.spark, self.key, self.buckets = spark, key, buckets
        self.warehouse = Warehouse(spark, folder)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Store rows in new folders; return the folder of each bucket."""
        build = f"build={uuid.uuid4().hex}"
        base = f"{self.warehouse.folder}/rows"
        rows = rows.withColumn("bucket", self._bucket()).repartition(self.buckets, "bucket").sortWithinPartitions("bucket", self.key)
        rows.write.partitionBy("bucket").parquet(f"{base}/{build}")
        return {i: f"{build}/bucket={i}" for i in range(self.buckets) if is_directory(self.spark, f"{base}/{build}/bucket={i}")}

    def _release(self, parts: dict[int, str], schema) -> None:
        self.warehouse.release({"rows": StoredTable(f"{self.warehouse.folder}/rows", tuple(parts.values()), schema)})

    def _parts(self) -> dict[int, str]:
        return {int(part.rpartition("=")[2]): part for part in self.warehouse.tables()["rows"].parts}

    def exists(self) -> bool:
        return "rows" in self.warehouse.tables()

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        self._release(self._write(rows), rows.schema)

    def read(self) -> DataFrame:
        return self.warehouse.read("rows")

    def change(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Replace the buckets that hold the keys of ``changes`` by ``merge(their rows, changes)``; return how many.

        ``merge`` must leave rows with other keys as they are.
        """
        touched = [row.bucket for row in changes.select(self._bucket().alias("bucket")).distinct().collect()]  # one row per bucket at most
        if not touched:
            return 0
        table, parts = self.warehouse.tables()["rows"], self._parts()
        rows = StoredTable(table.base, tuple(parts[i] for i in touched if i in parts), table.schema).read(self.spark)
        written = self._write(merge(rows, changes).select(*table.schema.fieldNames()))
        self._release({i: part for i, part in parts.items() if i not in touched} | written, table.schema)
        return len(touched)
