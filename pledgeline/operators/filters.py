"""Scope and lookback filters.

Each filter compares the raw column with a literal so that the predicate can be pushed down to
Parquet and JDBC scans. Null values are always filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from pledgeline.functions.columns import ColumnOrName, column, quoted
from pledgeline.functions.dates import timestamp_ntz_literal


def filter_scope(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Keep the rows of one client, campaign or other scope."""
    return df.filter(column(col_name) == value)


def filter_not_null(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Keep rows in which none of the given columns is null. Empty strings are not treated as null."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names) or "true"
    )


def filter_lookback_days(
    df: DataFrame, time_col: ColumnOrName, as_of: datetime, days_back: int | None
) -> DataFrame:
    """Keep rows dated on or after the calendar day ``days_back`` days before ``as_of``."""
    if days_back is None:
        return df.filter(column(time_col).isNotNull())
    return df.filter(
        column(time_col)
        >= timestamp_ntz_literal(as_of.date() - timedelta(days=days_back))
    )


def filter_lookback_instant(
    df: DataFrame, time_col: ColumnOrName, as_of: datetime, days_back: int | None
) -> DataFrame:
    """Keep rows at or after the instant exactly ``days_back`` days before ``as_of``.

    Dates are compared as midnight, so the boundary day is excluded unless ``as_of`` is also midnight.
    """
    if days_back is None:
        return df.filter(column(time_col).isNotNull())
    return df.filter(
        column(time_col) >= timestamp_ntz_literal(as_of - timedelta(days=days_back))
    )


def filter_not_future(
    df: DataFrame, time_col: ColumnOrName, as_of: datetime
) -> DataFrame:
    """Keep rows dated on or before the day of ``as_of``, regardless of time of day."""
    return df.filter(
        column(time_col) < timestamp_ntz_literal(as_of.date() + timedelta(days=1))
    )
