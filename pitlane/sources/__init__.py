"""Readers and writers for landing files and warehouse tables."""

from pitlane.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
