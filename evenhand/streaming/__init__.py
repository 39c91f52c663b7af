"""Incremental jobs over arriving score rows."""
