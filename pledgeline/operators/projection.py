"""Column projections: renaming, casting, formatting as text and unpivoting rows into cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from pledgeline.functions.columns import column, or_blank
from pledgeline.functions.dates import (
    DISPLAY_DATETIME_FORMAT,
    TEMPORAL_TYPES,
    calendar_columns,
    format_datetime,
    parse_mixed_date,
)
from pledgeline.functions.outcomes import decode_codes
from pledgeline.operators.headers import deduplicate_names
from pledgeline.settings import OutcomeRules


def project_rename(
    df: DataFrame,
    mapping: Mapping[str, str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and rename the columns in ``mapping``, and add ``constants`` as literal columns."""
    return df.select(
        *(column(old).alias(new) for old, new in mapping.items()),
        *(F.lit(value).alias(name) for name, value in (constants or {}).items()),
    )


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast columns in place so that keys from different systems are comparable. Nulls are preserved."""
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in types.items()}
    )


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Rename duplicate columns to ``a``, ``a.1``, ``a.2``. Matching is case-insensitive, as in Spark."""
    return df.toDF(*deduplicate_names(df.columns, fold=str.lower))


def add_calendar_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Add week, month, year and quarter from ``date_col``, which may be temporal, a string or missing."""
    if date_col in df.columns:
        parsed_date = parse_mixed_date(date_col, df.schema[date_col].dataType)
    else:
        parsed_date = F.lit(None).cast("date")
    return df.withColumns(calendar_columns(parsed_date))


def apply_status_overrides(df: DataFrame, rules: OutcomeRules) -> DataFrame:
    """Mark unanswered leads that reached the attempt limit as exhausted, then relabel special statuses."""
    status = F.col("status")
    is_exhausted = status.isin(*rules.unanswered_statuses) & (
        F.col("call_count") >= rules.attempt_limit
    )
    labels = {
        rules.voicemail_status: rules.voicemail_label,
        rules.exhausted_status: rules.exhausted_label,
        rules.callback_status: rules.callback_label,
    }
    return df.withColumn(
        "status", F.when(is_exhausted, rules.exhausted_status).otherwise(status)
    ).withColumn(
        "status_label", decode_codes(status, labels, otherwise=F.col("status_label"))
    )


def render_as_text(
    df: DataFrame, date_formats: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert every column to a string for sheet output. Null and NaN values become ``''``.

    Dates and timestamps use ``dd-MM-yyyy HH:mm`` unless overridden per column in ``date_formats``.
    """

    def format_field(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, TEMPORAL_TYPES):
            return format_datetime(
                value, (date_formats or {}).get(field.name, DISPLAY_DATETIME_FORMAT)
            )
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = F.when(~F.isnan(value), value)
        return value.cast("string")

    return df.select(
        *(or_blank(format_field(field)).alias(field.name) for field in df.schema)
    )


def unpivot_cells(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_cols``, a 1-based ``col_index`` and ``cell_text``."""
    cell_texts = F.array(
        *(or_blank(column(name).cast("string")) for name in value_cols)
    )
    exploded_df = df.select(
        *map(column, id_cols), F.posexplode(cell_texts).alias("col_index", "cell_text")
    )
    return exploded_df.withColumn("col_index", F.col("col_index") + 1)
