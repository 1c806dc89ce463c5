"""Structured Streaming refreshes over folders where extract files arrive."""

from carelake.streaming.refresh import (
    apply_change_stream,
    department_visit_counts_stream,
    file_stream,
    stage_file_stream,
)

__all__ = [
    "apply_change_stream",
    "department_visit_counts_stream",
    "file_stream",
    "stage_file_stream",
]
