"""Readers for raw inputs and sinks for stored tables."""
from stormlake.sources.tables import table, read_table, table

__all__ = ["fact_table", "read_table", "table"]
