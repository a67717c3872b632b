"""Readers and writers: the raw sheet, lookups, exports, run records and stored tables."""

from panelcast.sources.tables import (
    SHEET_SCHEMA,
    read_lookups,
    read_sheet,
    read_table,
)

__all__ = ["SHEET_SCHEMA", "read_lookups", "read_sheet", "read_table"]
