"""Table readers, raw landing and lake storage."""

from wagerlake.sources.tables import RAW_EVENT_SCHEMA, read_table

__all__ = ["RAW_EVENT_SCHEMA", "read_table"]
