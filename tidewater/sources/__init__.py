"""Readers that turn stored files, raw lines, byte payloads and streams into typed DataFrames."""

from tidewater.sources.tables import read_table

__all__ = ["read_table"]
