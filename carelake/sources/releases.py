"""Tables that readers see change together.

A warehouse is a folder of stored tables and *releases*. A release is a small file
that names the folders which make up every table at one moment. Jobs first write
new folders beside the old ones and then publish one release for all of them, so
a reader never sees new visits beside an old mart, neither during a build nor after a
failed one. A table may be put together from folders of several builds, which
lets a build write only the days that changed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources.sinks import _new_version_name
from carelake.sources.storage import _hadoop_path


@dataclass(frozen=True)
class StoredTable:
    """The ``parts`` (folders below ``base``) that hold a table's rows, and its columns.

    ``made_from`` may name the input, so that a job can tell whether the table is still up to date.
    """

    base: str
    parts: tuple[str, ...]
    schema: T.StructType
    made_from: str = ""

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.parts:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.base}/{part}".rstrip("/") for part in self.parts]
        rows = spark.read.schema(self.schema).option("basePath", self.base).parquet(*paths)
        return rows.select(*self.schema.fieldNames())


class Warehouse:
    """The released tables below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def tables(self) -> dict[str, StoredTable]:
        """All tables of the newest release; none before the first."""
        releases, files = _hadoop_path(self.spark, f"{self.folder}/releases")
        names = [s.getPath().getName() for s in files.listStatus(releases)] if files.exists(releases) else []
        newest = max((name for name in names if name.endswith(".json")), default=None)
        if newest is None:
            return {}
        stream = files.open(_hadoop_path(self.spark, f"{self.folder}/releases/{newest}")[0])
        try:
            content = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return {name: StoredTable(t["base"], tuple(t["parts"]), T.StructType.fromJson(t["schema"]), t["made_from"]) for name, t in content.items()}

    def read(self, name: str) -> DataFrame:
        """The rows of table ``name`` in the newest release."""
        tables = self.tables()
        if name not in tables:
            raise FileNotFoundError(f"no released table {name} in {self.folder}")
        return tables[name].read(self.spark)

    def release(self, changed: dict[str, StoredTable], dropped: Sequence[str] = ()) -> None:
        """Publish ``changed`` tables together; all others stay as they are, apart from those ``dropped``."""
        tables = {name: table for name, table in self.tables().items() if name not in dropped} | changed
        content = {name: {"base": t.base, "parts": t.parts, "schema": t.schema.jsonValue(), "made_from": t.made_from} for name, t in tables.items()}
        name = f"{self.folder}/releases/{_new_version_name()}"
        path, files = _hadoop_path(self.spark, f"{name}.json")
        draft = _hadoop_path(self.spark, f"{name}.draft")[0]
        stream = files.create(draft)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        # Readers look for finished names only, and renaming a file is one step.
        if not files.rename(draft, path):
            raise OSError(f"could not publish the release {path}")
