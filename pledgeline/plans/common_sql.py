"""DuckDB expressions shared by the SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

STOP_CODES = "('202', '204', '205', '206', '207', '208')"
REASON_CODES = "('200', '202', '204', '205', '206', '207', '208')"
REACHED_CODES = "('100', '200', '201', '202', '204', '205', '206', '207', '208', '300')"

# Unicode whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def trim_spaces_sql(expr: str) -> str:
    """Trim only U+0020 spaces; DuckDB's default ``trim`` also removes other space characters."""
    return f"trim({expr}, ' ')"


def strip_whitespace_sql(expr: str) -> str:
    """Strip leading and trailing whitespace and ASCII separator characters."""
    padding = rf"[{WHITE_SPACE}\x1c-\x1f]+"
    return f"regexp_replace({expr}, '^{padding}|{padding}$', '', 'g')"


def parse_timestamp_strict_sql(expr: str, pattern: str, fmt: str) -> str:
    """Parse a valid timestamp (year 1 or later) that fully matches ``pattern``, else NULL."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"if(regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0, {parsed}, NULL)"


def parse_date_sql(expr: str, separator: str = "-") -> str:
    """Parse a day-first date."""
    pattern = f"[{separator}]".join(["[0-9]{1,2}", "[0-9]{1,2}", "[0-9]{4}"])
    return f"CAST({parse_timestamp_strict_sql(expr, pattern, separator.join(['%d', '%m', '%Y']))} AS DATE)"


def parse_datetime_sql(expr: str) -> str:
    """Parse a day-first timestamp with hours and minutes."""
    pattern = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}"
    return parse_timestamp_strict_sql(expr, pattern, "%d-%m-%Y %H:%M")


def parse_multi_format_date_sql(expr: str) -> str:
    """Parse a date in any of the four supported formats."""
    iso_date = parse_timestamp_strict_sql(
        expr, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"
    )
    return f"coalesce({', '.join(parse_date_sql(expr, sep) for sep in '-/.')}, CAST({iso_date} AS DATE))"


def parse_serial_date_sql(expr: str) -> str:
    """Parse a spreadsheet serial date within the years 1 to 9999."""
    days = f"TRY_CAST(split_part({expr}, '.', 1) AS INTEGER)"
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')
                     AND {days} BETWEEN -693593 AND 2958465
                    THEN DATE '1899-12-30' + {days} END"""


def parse_amount_sql(expr: str) -> str:
    """Parse a manually entered amount as integer cents."""
    digits = trim_spaces_sql(f"regexp_replace({expr}, '[,.]', '', 'g')")
    return f"""CASE WHEN {digits} = '' THEN 0
                    WHEN regexp_full_match({digits}, '[+-]?[0-9]+')
                    THEN TRY_CAST({digits} AS INTEGER) END"""


def week_start_sql(expr: str) -> str:
    """Truncate a date or timestamp to the Monday of its week."""
    return f"CAST(date_trunc('week', {expr}) AS DATE)"


def month_start_sql(expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def seconds_between_sql(start: str, end: str) -> str:
    """Compute the whole seconds between two timestamps, truncated toward zero."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def calendar_columns_sql(date_expr: str) -> str:
    """Build the ``iso_week``, ``cal_month``, ``iso_year`` and ``iso_quarter`` columns."""
    return f"""CAST(week({date_expr}) AS INTEGER) AS iso_week,
               CAST(month({date_expr}) AS INTEGER) AS cal_month,
               CAST(isoyear({date_expr}) AS INTEGER) AS iso_year,
               CAST(quarter({week_start_sql(date_expr)} + 3) AS INTEGER) AS iso_quarter"""


def recording_url_sql(file_name: str) -> str:
    """Build a recording's playback URL from its file name."""
    date_prefix = f"split_part({file_name}, '-', 1)"
    return f"""CASE WHEN coalesce({file_name}, '') = '' THEN ''
                    ELSE 'https://recordings.example/' || {date_prefix}[1:4] || '-' || {date_prefix}[5:6] || '-'
                         || {date_prefix}[7:8] || '/' || {file_name} || '.mp3' END"""


AGENT_NAME = f"""
CASE WHEN {trim_spaces_sql("infix")} = ''
     THEN concat({trim_spaces_sql("first_name")}, ' ', {trim_spaces_sql("last_name")})
     ELSE concat({trim_spaces_sql("first_name")}, ' ', {trim_spaces_sql("infix")}, ' ', {trim_spaces_sql("last_name")})
END"""

ORDER_STATUS_LABEL = """
CASE order_status_id WHEN 1 THEN 'In afwachting...' WHEN 2 THEN 'Afval'
                     WHEN 3 THEN 'Uitval' WHEN 4 THEN 'Goedgekeurd' END"""

HAS_INVALID_AMOUNT = f"""
((amount_raw IS NOT NULL AND {parse_amount_sql("amount_raw")} IS NULL)
 OR (amount_override_raw IS NOT NULL AND {parse_amount_sql("amount_override_raw")} IS NULL))"""

NORMALIZED_RECRUITER = f"nullif(lower({trim_spaces_sql('recruiter')}), '')"
