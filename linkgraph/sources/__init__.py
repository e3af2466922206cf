"""Readers for raw registry tables and for files this package exports."""

from linkgraph.sources.tables import (
    RAW_SCHEMAS,
    read_stream,
    read_table,
    shared_root,
    new_run_dir,
)

__all__ = ["RAW_SCHEMAS", "read_stream", "read_table", "shared_root", "new_run_dir"]
