"""Sources and sinks: staged inputs (Parquet or CSV) and the versioned table store."""

from goldmeld.sources.staging import (
    read_staging,
    read_staging_csv,
    staging_path,
    staging_schema,
)
from goldmeld.sources.store import TableStore, scratch_root

__all__ = [
    "read_staging",
    "read_staging_csv",
    "staging_path",
    "staging_schema",
    "TableStore",
    "scratch_root",
]
