"""Readers and writers: raw extracts in, stored tables out."""
from carelake.sources.raw import read_raw, read_table
from carelake.sources.releases import StoredTable, Warehouse
from carelake.sources.sinks import (
    latest_version,
    read_current,
    publish_view,
    write_clustered,
    write_partitioned,
    write_table,
)
from carelake.sources.storage import is_directory, shared_folder

__all__ = [
    "StoredTable",
    "Warehouse",
    "latest_version",
    "read_current",
    "is_directory",
    "publish_view",
    "read_raw",
    "read_table",
    "shared_folder",
    "write_clustered",
    "write_partitioned",
    "write_table",
]
