"""Test column functions against hand-written cases and Python's date and string handling."""

from __future__ import annotations

import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from pledgeline.functions import amounts, dates, outcomes, text
from pledgeline.settings import OutcomeRules, RunSettings
from tests.support import configured, frame

RULES = OutcomeRules()


def assert_expression_cases(spark, schema: str, expression, cases: list[tuple]) -> None:
    """Assert the expression's result for each case, given as ``(*inputs, expected)``."""
    rows = (
        frame(spark, schema, [case[:-1] for case in cases]).select(expression).collect()
    )
    assert [(*case[:-1], value) for case, (value,) in zip(cases, rows)] == cases


def test_full_name(spark):
    # These names are synthetic test data.
    cases = [
        (" Jan", "", "Smit", "Jan Smit"),
        ("Jan", "  ", "Smit ", "Jan Smit"),
        ("Jan", "de ", "Wit", "Jan de Wit"),
        ("Jan\t", "\t", "Wit", "Jan\t \t Wit"),
        ("Jan", None, "Smit", "Jan  Smit"),
        (None, "", None, " "),
        (None, None, None, "  "),
    ]
    assert_expression_cases(
        spark, "a string, b string, c string", text.full_name("a", "b", "c"), cases
    )


def test_trim_text_matches_python_strip(spark):
    whitespace = [chr(n) for n in range(sys.maxunicode) if chr(n).isspace()]
    non_whitespace = ["\N{ZERO WIDTH SPACE}", "\N{ZERO WIDTH NO-BREAK SPACE}", "\x00"]
    values = [f"{c} x{c}y {c}" for c in whitespace + non_whitespace]
    assert_expression_cases(
        spark,
        "v string",
        text.trim_text("v", "whitespace"),
        [(v, v.strip()) for v in values],
    )
    assert_expression_cases(
        spark, "v string", text.trim_text("v"), [(v, v.strip(" ")) for v in values]
    )


def test_normalize_note_collapses_all_whitespace(spark):
    cases = [(f"{c}A{c}b {c}C{c} d e", "a b c d e") for c in text.WHITE_SPACE]
    cases += [("a\x1fb", "a\x1fb"), (text.WHITE_SPACE, None), ("", None), (None, None)]
    assert_expression_cases(spark, "v string", text.normalize_note("v"), cases)


def test_normalize_name_uses_full_unicode_lowercasing(spark):
    names = [" Østëlle ", "ΟΔΟΣ", "İZ", "\tAnn"]
    cases = [(name, name.strip(" ").lower()) for name in names] + [("  ", None)]
    assert_expression_cases(spark, "v string", text.normalize_name("v"), cases)


def test_recording_url(spark):
    cases = [
        ("20250818-42", "https://calls.example/2025-08-18/20250818-42.mp3"),
        ("2025081899", "https://calls.example/2025-08-18/2025081899.mp3"),
        ("abc", "https://calls.example/abc--/abc.mp3"),
        ("-1", "https://calls.example/--/-1.mp3"),
        ("", ""),
        (None, ""),
    ]
    assert_expression_cases(
        spark, "v string", text.recording_url("v", "https://calls.example/"), cases
    )


def test_parse_effective_amount(spark):
    cases = [
        ("7,50", "1000", 750),
        ("1.250,00", None, 125_000),
        ("7,5", None, 75),
        ("", "900", 0),
        (None, " 9,00 ", 900),
        ("abc", "900", None),
        ("-2147483648", None, -(2**31)),
        ("2147483648", None, None),
        ("5\n", None, None),
        (None, None, None),
    ]
    assert_expression_cases(
        spark, "a string, b string", amounts.parse_effective_amount("a", "b"), cases
    )


def test_strict_amount_parsing_raises_only_on_malformed_input(spark):
    strict_expr = amounts.parse_effective_amount("a", "b", strict=True)
    assert_expression_cases(
        spark, "a string, b string", strict_expr, [("", "x", 0), (None, None, None)]
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable amount: ten"):
        assert_expression_cases(
            spark, "a string, b string", strict_expr, [(None, "ten", None)]
        )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    day = date(2025, 2, 1)
    valid_cases = [("01-02-2025", day), ("1-2-2025", day), ("1-1-0001", date.min)]
    invalid_values = [
        "31-02-2025",
        "n/a",
        "1-2-25",
        "001-2-2025",
        " 1-2-2025",
        "1-2-2025\n",
        "1-1-0000",
        None,
    ]
    assert_expression_cases(
        spark,
        "v string",
        dates.parse_date("v"),
        valid_cases + [(v, None) for v in invalid_values],
    )
    compact_cases = [
        ("20250201", date(2025, 2, 1)),
        ("2025021", None),
        ("20250230", None),
    ]
    assert_expression_cases(
        spark, "v string", dates.parse_date("v", "yyyyMMdd"), compact_cases
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_time = datetime(2025, 3, 30, 2, 30)
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Amsterdam"}):
        parse_cases = [
            ("30-3-2025 2:30", gap_time),
            ("30-3-2025 2:30:00", None),
            ("1-1-2025 24:0", None),
        ]
        assert_expression_cases(
            spark, "v string", dates.parse_datetime("v"), parse_cases
        )
        format_cases = [
            (gap_time + timedelta(seconds=59.9), "30-03-2025 02:30"),
            (None, None),
        ]
        assert_expression_cases(
            spark, "v timestamp_ntz", dates.format_datetime("v"), format_cases
        )
        duration_cases = [
            (gap_time, gap_time + timedelta(seconds=n), int(n))
            for n in (3600.9, -0.9, -1.9)
        ]
        assert_expression_cases(
            spark,
            "a timestamp_ntz, b timestamp_ntz",
            dates.seconds_between("a", "b"),
            duration_cases,
        )


def test_parse_mixed_date_by_column_type(spark):
    numeric_cases = [
        (45658.9, date(2025, 1, 1)),
        (-1.9, date(1899, 12, 29)),
        (1e300, None),
    ]
    numeric_cases += [(float("nan"), None)]
    assert_expression_cases(
        spark, "v double", dates.parse_mixed_date("v", DoubleType()), numeric_cases
    )
    timestamp_cases = [(datetime(2025, 4, 3, 23, 59), date(2025, 4, 3))]
    assert_expression_cases(
        spark,
        "v timestamp_ntz",
        dates.parse_mixed_date("v", TimestampNTZType()),
        timestamp_cases,
    )
    string_cases = [
        (v, date(2025, 4, 3))
        for v in ("03/04/2025", " 3.4.2025 ", "2025-04-03", "45750.5")
    ]
    assert_expression_cases(
        spark,
        "v string",
        dates.parse_mixed_date("v"),
        [*string_cases, ("4/13/2025", None)],
    )


def test_calendar_columns_match_python_over_fifty_years(spark):
    def get_calendar_fields(day: date) -> tuple:
        year, week, _ = day.isocalendar()
        return (
            week,
            day.month,
            year,
            (date.fromisocalendar(year, week, 4).month + 2) // 3,
        )

    days = [
        date.min,
        date.max,
        *(date(1990, 1, 1) + timedelta(days=n) for n in range(18_628)),
    ]
    calendar_expr = F.struct(*dates.calendar_columns("v").values())
    assert_expression_cases(
        spark,
        "v date",
        calendar_expr,
        [(day, get_calendar_fields(day)) for day in days],
    )


def test_order_status_labels(spark):
    cases = [
        (1, "In afwachting..."),
        (2, "Afval"),
        (3, "Uitval"),
        (4, "Goedgekeurd"),
        (5, None),
    ]
    assert_expression_cases(
        spark,
        "v bigint",
        outcomes.decode_codes("v", outcomes.ORDER_STATUS_LABELS),
        cases,
    )


def test_classify_reached(spark):
    cases = [
        ("202", 1, "Ja"),
        ("203", 1, "Loopt nog"),
        (None, 1, "Loopt nog"),
        ("203", 2, "Nee"),
        ("401", None, "Nee"),
    ]
    assert_expression_cases(
        spark, "c string, s int", outcomes.classify_reached("c", "s", RULES), cases
    )


def test_classify_dropped(spark):
    cases = [
        ("202", 2, None, None, "Ja"),
        ("202", 1, None, None, "Loopt nog"),
        ("202", None, None, None, "Nee"),
        ("200", 2, "4.99", "900", "Ja"),
        ("200", 2, "7,50", "300", "Ja"),
        ("200", 2, "junk", "", "Ja"),
        ("200", 2, "5,00", "500", "Nee"),
        ("200", 2, None, None, "Nee"),
        ("201", 2, "1", "1", "Nee"),
    ]
    dropped_expr = outcomes.classify_dropped("c", "s", ["a", "b"], RULES)
    assert_expression_cases(
        spark, "c string, s int, a string, b string", dropped_expr, cases
    )


def test_notes_are_split_by_result_code(spark):
    cases = [
        ("n", "200", ("n", None)),
        ("n", "100", (None, "n")),
        ("n", None, (None, "n")),
    ]
    split_expr = F.struct(*outcomes.split_value_by_code("n", "c", RULES.reason_codes))
    assert_expression_cases(spark, "n string, c string", split_expr, cases)


def test_window_includes_boundary_day_only_at_midnight():
    assert RunSettings(datetime(2025, 8, 29, 0, 0, 1)).first_window_day == date(
        2025, 8, 2
    )
    assert RunSettings(datetime(2025, 8, 29)).first_window_day == date(2025, 8, 1)
    assert RunSettings(datetime(2025, 8, 29)).whole_history.first_window_day is None


def test_settings_reject_timezone_aware_datetime_and_negative_lookback():
    with pytest.raises(ValueError, match="zone"):
        RunSettings(datetime.fromisoformat("2025-08-29T12:00+02:00"))
    with pytest.raises(ValueError, match="negative"):
        RunSettings(datetime(2025, 8, 29), days_back=-1)
