"""Input tables, working tables and small helpers around Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.words import slices
from carelake.sources.raw import table_path
from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.sinks import write_table
from carelake.sources.storage import _hadoop_path, shared_folder

#: Rows up to which a table of small rows may be sent to every executor.
BROADCAST_ROWS = 100_000


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a working table once into the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it. The session removes the folder when it ends.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, f"llm/{name}")
    df.write.parquet(folder)
    path, files = _hadoop_path(spark, folder)
    files.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def stage_result(spark: SparkSession, folder: str, made_from: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` gives, kept in ``folder`` for later runs.

    ``made_from`` names the input and what is done with it. If the folder has a complete table made from the
    same, it is read and ``make`` is not called.
    """
    warehouse = Warehouse(spark, folder)
    table = warehouse.tables().get("result")
    if table is None or table.made_from != made_from:
        result = make()
        table = StoredTable(write_table(result, folder), ("",), result.schema, made_from)
        warehouse.release({"result": table})
    return table.read(spark)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small; otherwise Spark shuffles for its joins."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows of equal ``key``, one batch per key, from rows that arrive sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield _joined(held)
            held = []
        begin = 0
        for end in edges.tolist():
            held.append(batch.slice(begin, end - begin))
            yield _joined(held)
            held, begin = [], end
        held.append(batch.slice(begin))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def add_text_columns(df: DataFrame, text_column: str, added: str, prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]], keep_text: bool = True) -> DataFrame:
    """Add columns that are computed from the text of each row.

    ``added`` declares the new columns; an input column with the name of one of
    them is replaced. ``prepare`` runs once in each task and returns the function
    that turns a batch of rows into the new columns. Without ``keep_text`` the text
    itself is left out of the result, which saves sending it back to Spark.
    """
    new = T.StructType.fromDDL(added)
    df = df.drop(*(name for name in new.names if name != text_column))
    kept = [name for name in df.columns if keep_text or name != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in slices(batch, text_column):
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *work(part)], [*kept, *new.names])

    return df.mapInArrow(run, T.StructType([*(df.schema[name] for name in kept), *new.fields]))


def hashed_counts(df: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray], bits: int, kind: type = np.int64) -> np.ndarray:
    """Count the hashes of a column in a table of ``2**bits`` counters.

    ``hashes`` turns an Arrow array into 64-bit hashes; their top bits choose
    the counter. Every row is counted. Each task adds up its own table, the
    tables are summed in pieces over all executors, and the result has the
    same size whatever the input, so it may be sent to every task. Counters of the
    kind ``bool`` only tell whether a hash occurs.
    """
    piece = min(bits, 12)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, kind)
        for batch in batches:
            for part in slices(batch, column) if not pa.types.is_integer(batch.schema.field(column).type) else [batch]:
                at = (hashes(part.column(column)) >> np.uint64(64 - bits)).astype(np.int64)
                if kind is bool:
                    table[at] = True
                elif len(at) > len(table) // 8:
                    table += np.bincount(at, minlength=len(table))
                else:
                    np.add.at(table, at, 1)
        pieces = table.reshape(-1, 1 << piece)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.record_batch({"piece": pa.array(used, pa.int32()), "counts": pa.array([pieces[i].tobytes() for i in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column("piece").to_pylist(), batch.column("counts"), strict=True):
                values = np.frombuffer(counts.as_buffer(), kind)
                total[key] = total[key] + values if key in total else values
        yield pa.record_batch({"piece": pa.array(list(total), pa.int32()), "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    schema = "piece int, counts binary"
    out = np.zeros((1 << (bits - piece), 1 << piece), kind)
    for row in df.select(column).mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).toLocalIterator():
        out[row.piece] = np.frombuffer(row.counts, kind)
    return out.ravel()
