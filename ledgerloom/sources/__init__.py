"""Readers and writers: typed input tables, CSV and the output store."""

from ledgerloom.sources.tables import SCHEMAS, TableSet, read_table
from ledgerloom.sources.store import (
    Store,
    checkpoint_dir,
    cut_lineage,
    upsert_latest,
)

__all__ = ["SCHEMAS", "Store", "TableSet", "checkpoint_dir", "cut_lineage", "read_table", "upsert_latest"]
