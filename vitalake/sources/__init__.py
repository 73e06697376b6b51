"""Readers and writers for the lake's datasets."""

from vitalake.sources.readers import (
    read_delimited,
    read_delimited_lines,
    read_typed,
    read_headerless,
    read_dataset,
    read_partition,
    read_snapshot,
    read_snapshots,
    infer_schema,
    schema_rows,
)
from vitalake.sources.writers import write_dataset, write_routed, write_snapshot, write_snapshots
from vitalake.sources.lake import Lake, snapshot_path

__all__ = [
    "read_delimited",
    "read_delimited_lines",
    "read_typed",
    "read_headerless",
    "read_dataset",
    "read_partition",
    "read_snapshot",
    "read_snapshots",
    "infer_schema",
    "schema_rows",
    "write_dataset",
    "write_routed",
    "write_snapshot",
    "write_snapshots",
    "Lake",
    "snapshot_path",
]
