"""Column removal that turns landed inspection lines into the cleaned table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from vinrich.defaults import DROP_COLUMNS, LANDING_COLUMNS


def _spellings(name: str) -> set[str]:
    low = name.lower()
    return {low, low.replace(" ", "_").replace("-", "_")}


def columns_to_drop(columns: Iterable[str], names: Iterable[str] = DROP_COLUMNS) -> list[str]:
    """Columns whose name equals a listed name ignoring case, in their table order.

    A listed name matches both as written and in its landed spelling (lower case, underscores
    for spaces and hyphens), so 'Wheel Removed 1' drops ``wheel_removed_1`` and
    ``WHEEL REMOVED 1`` but never ``wheel_removed_5``.
    """
    wanted: set[str] = set()
    for n in names:
        wanted |= _spellings(n)
    return [c for c in columns if c.lower() in wanted]


def drop_columns(df: DataFrame, names: Iterable[str] = DROP_COLUMNS) -> DataFrame:
    """Drop the listed columns that are present; absent names are fine and order is kept."""
    to_drop = columns_to_drop(df.columns, names)
    return df.drop(*to_drop) if to_drop else df


def cleaned(df: DataFrame) -> DataFrame:
    """Cleaned inspection rows: drop-list columns and landing metadata removed."""
    out = drop_columns(df)
    landing = [c for c in out.columns if c in LANDING_COLUMNS]
    return out.drop(*landing) if landing else out
