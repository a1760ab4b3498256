"""Date and local timestamp helpers: strict parsing, formatting, differences and the ISO calendar.

The sources store local timestamps without a time zone. Spark's pattern-based parser and formatter
use the session time zone, which shifts timestamps that fall in a DST gap, and the parser accepts
extra digits and signed years. These functions are strict and independent of the session time zone.

Formats use ``d``, ``M``, ``H`` and ``m`` for one or two digits, the doubled letters for exactly
two, and ``yyyy`` for the years 0001 to 9999.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from pledgeline.functions.columns import ColumnOrName, column

INPUT_DATE_FORMAT = "d-M-yyyy"
INPUT_DATETIME_FORMAT = "d-M-yyyy H:m"
DISPLAY_DATE_FORMAT = "dd-MM-yyyy"
DISPLAY_DATETIME_FORMAT = "dd-MM-yyyy HH:mm"
MIXED_DATE_FORMATS = ("d-M-yyyy", "d/M/yyyy", "d.M.yyyy", "yyyy-MM-dd")

# Epoch (day 0) of spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

_FORMAT_TOKEN_RE = re.compile("(yyyy|MM?|dd?|HH?|mm?)")
_FIELD_EXTRACTORS = {
    "y": F.year,
    "M": F.month,
    "d": F.dayofmonth,
    "H": F.hour,
    "m": F.minute,
}
_DIGITS_BY_WIDTH = {1: r"\d\d?", 2: r"\d\d", 4: r"(?!0000)\d\d\d\d"}


def _format_to_regex(fmt: str) -> str:
    """Build an anchored regex for ``fmt``, with one capture group per field."""
    parts = (
        (
            f"({_DIGITS_BY_WIDTH[len(part)]})"
            if _FORMAT_TOKEN_RE.match(part)
            else re.escape(part)
        )
        for part in _FORMAT_TOKEN_RE.split(fmt)
    )
    return r"\A" + "".join(parts) + r"\z"


def _reformat_fields(text: Column, fmt: str, template: str) -> Column:
    """Rearrange the fields of a string in ``fmt`` into a template such as ``{y}-{M}-{d}``."""
    group_refs = {
        token[0]: f"${n}"
        for n, token in enumerate(_FORMAT_TOKEN_RE.findall(fmt), start=1)
    }
    return F.regexp_replace(text, _format_to_regex(fmt), template.format(**group_refs))


def _to_iso_date_string(text: Column, fmt: str) -> Column:
    """Reorder a date string in ``fmt`` to year-month-day.

    This runs on every scan of the leads, so it splits on the separator where possible, which is
    faster than a second regex match.
    """
    _, first, separator, second, _, third, _ = _FORMAT_TOKEN_RE.split(fmt)
    if not separator or fmt != separator.join([first, second, third]):
        return _reformat_fields(text, fmt, "{y}-{M}-{d}")
    fields = {
        first[0]: F.substring_index(text, separator, 1),
        second[0]: F.substring_index(
            F.substring_index(text, separator, 2), separator, -1
        ),
        third[0]: F.substring_index(text, separator, -1),
    }
    return F.concat_ws("-", fields["y"], fields["M"], fields["d"])


def parse_date(text: ColumnOrName, fmt: str = INPUT_DATE_FORMAT) -> Column:
    """Parse a date, returning null unless it is valid and matches ``fmt`` exactly."""
    text = column(text)
    return F.when(
        text.rlike(_format_to_regex(fmt)),
        _to_iso_date_string(text, fmt).try_cast("date"),
    )


def parse_datetime(text: ColumnOrName, fmt: str = INPUT_DATETIME_FORMAT) -> Column:
    """Parse a local timestamp, returning null unless it is valid and matches ``fmt`` exactly."""
    text = column(text)
    iso_text = _reformat_fields(text, fmt, "{y}-{M}-{d} {H}:{m}")
    return F.when(text.rlike(_format_to_regex(fmt)), iso_text.try_cast("timestamp_ntz"))


def serial_to_date(days: Column) -> Column:
    """Convert an integer spreadsheet serial to a date, or null outside the years 1 to 9999."""
    in_range = days.between(
        (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
    )
    return F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH), days.try_cast("int")))


def parse_serial_date(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date stored as a string, truncating any fractional day."""
    text = column(text)
    whole_days = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), serial_to_date(whole_days))


def parse_mixed_date(
    value: ColumnOrName,
    data_type: DataType = StringType(),
    formats: Sequence[str] = MIXED_DATE_FORMATS,
) -> Column:
    """Convert a date, timestamp, numeric or string column of ``data_type`` to a date.

    Numbers are read as serial dates. Strings are tried against ``formats``, then as serial dates.
    """
    value = column(value)
    if isinstance(data_type, TEMPORAL_TYPES):
        return value.cast("date")
    if isinstance(data_type, NumericType):
        return serial_to_date(value.try_cast("int"))
    text = F.trim(value)
    return F.coalesce(
        *(parse_date(text, fmt) for fmt in formats), parse_serial_date(text)
    )


def format_datetime(value: ColumnOrName, fmt: str = DISPLAY_DATETIME_FORMAT) -> Column:
    """Format a date or timestamp as a string using ``fmt``. Nulls are preserved."""
    timestamp = column(value).cast("timestamp_ntz")

    def format_part(part: str) -> Column:
        if not _FORMAT_TOKEN_RE.match(part):
            return F.lit(part)
        digits = _FIELD_EXTRACTORS[part[0]](timestamp).cast("string")
        return digits if len(part) == 1 else F.lpad(digits, len(part), "0")

    return F.concat(
        *(format_part(part) for part in _FORMAT_TOKEN_RE.split(fmt) if part)
    )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, unaffected by time zones. A date maps to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two local timestamps, truncated toward zero."""
    return (column(end) - column(start)).cast("bigint")


def week_start(value: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = column(value).cast("date")
    return F.date_sub(day, F.weekday(day))


def month_start(value: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(column(value).cast("date"), "month")


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which is the year of the week's Thursday."""
    return F.year(F.date_add(week_start(day), 3))


def iso_quarter(day: ColumnOrName) -> Column:
    """Return the quarter of the week's Thursday, so that no week spans two quarters."""
    return F.quarter(F.date_add(week_start(day), 3))


def calendar_columns(day: ColumnOrName) -> dict[str, Column]:
    """Build the report's calendar columns: the calendar month and ISO week, year and quarter."""
    return {
        "iso_week": F.weekofyear(column(day)),
        "cal_month": F.month(column(day)),
        "iso_year": iso_year(day),
        "iso_quarter": iso_quarter(day),
    }
