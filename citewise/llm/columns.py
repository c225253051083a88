"""Column names that operators add to tables of unknown columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``table`` has no such column."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name
