"""Readers for the record, score and registry tables, text ingestion and writers."""

from evenhand.sources.tables import read_lines, read_table

__all__ = ["read_lines", "read_table"]
