"""Declared table schemas, typed readers and snapshot writers."""

from rosterlab.sources.schemas import SCHEMAS, WORKFORCE_TABLES, schema_of
from rosterlab.sources.tables import load_table, load_tables, publish_snapshot, read_snapshot

__all__ = [
    "SCHEMAS",
    "WORKFORCE_TABLES",
    "schema_of",
    "load_table",
    "load_tables",
    "publish_snapshot",
    "read_snapshot",
]
