"""Sinks: Parquet datasets, named tables and the insert-only spread store."""

from quotebars.sinks.corrections import CorrectedStore
from quotebars.sinks.datasets import (
    append_rows,
    dataset_exists,
    ensure_table,
    overwrite_partitions,
    overwrite_symbols,
    snapshot_table,
    write_if_absent,
)
from quotebars.sinks.folders import FolderSet
from quotebars.sinks.store import DuplicateBatchKeys, SpreadStore, StagedLoad, compact, export_sorted, refresh_export

__all__ = [
    "CorrectedStore",
    "DuplicateBatchKeys",
    "FolderSet",
    "SpreadStore",
    "StagedLoad",
    "append_rows",
    "compact",
    "dataset_exists",
    "ensure_table",
    "export_sorted",
    "overwrite_partitions",
    "overwrite_symbols",
    "refresh_export",
    "snapshot_table",
    "write_if_absent",
]
