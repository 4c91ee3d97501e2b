"""Helpers for tables between two steps: storing them, and names that clash with none of theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.sources.tables import stored

__all__ = ["stored", "unused"]


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
