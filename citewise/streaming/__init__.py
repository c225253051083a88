"""Incremental processing of newly arrived export rows."""
