"""Readers for the repository tables, with their declared schemas."""

from treeline.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
