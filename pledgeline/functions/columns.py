"""Helpers for column references and null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. A Column is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column(number), F.lit(0))


def null_to_false(condition: Column) -> Column:
    """Replace null with false so the condition can be negated safely."""
    return F.coalesce(condition, F.lit(False))
