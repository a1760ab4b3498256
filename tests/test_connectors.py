"""Test the CSV and JDBC connectors and parameterized queries."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from pledgeline.plans.report import lead_report
from pledgeline.plans.report_sql import LEAD_REPORT
from pledgeline.plans.sheet import export_sheet, import_sheet
from pledgeline.sources.csv import (
    HeaderMismatchError,
    read_csv_with_header,
    write_csv_with_header,
)
from pledgeline.sources.statements import run_parameterized_query
from pledgeline.sources.tables import Tables
from tests.awkward import EMOJI
from tests.support import assert_same_rows, frame, tuples

SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "#",
    "x",
    "\x00",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    values += ["NULL", "null", "007", "1e3", "é" * 100_000]
    rows = [*zip(values, reversed(values)), ("", ""), ("a", "b")]
    write_csv_with_header(
        frame(spark, "a string, b string", rows).repartition(3), f"{tmp_path}/out"
    )
    assert_same_rows(read_csv_with_header(spark, f"{tmp_path}/out").collect(), rows)

    stdlib_rows = []
    for path in tmp_path.glob("out/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["a", "b"]
        stdlib_rows += records
    assert_same_rows(stdlib_rows, rows)


def test_imports_csv_exported_from_spreadsheet(spark, tmp_path):
    lines = [
        "Result ID,a,a,,a.1",
        '007,"two\nlines", x ,,',
        ",,,,",
        '9,"say ""hi""",NULL,,z',
    ]
    (tmp_path / "saved.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    sheet_df = import_sheet(spark, str(tmp_path / "saved.csv"))
    assert sheet_df.columns == ["row_pos", "result_id", "a", "a.2", "", "a.1"]
    assert tuples(sheet_df) == [
        (2, "007", "two\nlines", " x ", "", ""),
        (3, "", "", "", "", ""),
        (4, "9", 'say "hi"', "NULL", "", "z"),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_with_header(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("header", "other"),
    [("a,b,", "b,a,"), ("a,a,b", "a,b,a"), ("a,,b", "a,,b,,c")],
    ids=["blank cell", "repeated cell", "further cells"],
)
def test_headers_with_blank_or_duplicate_names_must_match(
    spark, tmp_path, header, other
):
    for name in ("1.csv", "2.csv"):
        (tmp_path / name).write_text(f"{header}\n1,2,3\n")
    assert tuples(read_csv_with_header(spark, str(tmp_path))) == [("1", "2", "3")] * 2
    (tmp_path / "3.csv").write_text(f"{other}\n2,1,3\n")
    with pytest.raises(HeaderMismatchError):
        read_csv_with_header(spark, str(tmp_path))


def test_import_maps_display_headers_to_column_names(spark, awkward, tmp_path):
    sheet_df = Tables.from_folder(spark, awkward)["report_sheet"]
    export_sheet(sheet_df, f"{tmp_path}/out", display_headers=True)
    imported_df = import_sheet(spark, f"{tmp_path}/out")
    assert (imported_df.dtypes, tuples(imported_df)) == (
        sheet_df.dtypes,
        tuples(sheet_df),
    )


def test_bound_parameters_prevent_sql_injection(spark, awkward):
    tables = Tables.from_folder(spark, awkward)
    query = "SELECT id FROM {branches} WHERE name = :name"
    assert tuples(run_parameterized_query(tables, query, {"name": "North"})) == [(3,)]
    # This SQL injection payload is synthetic test data.
    assert tuples(run_parameterized_query(tables, query, {"name": "' OR ''='"})) == []


ORDERS = [
    (-(2**62), "", date(1900, 1, 1), datetime(1900, 1, 1)),
    (None, None, None, None),
    *[(5, f" é{EMOJI} ", date(2025, 3, 30), datetime(2025, 3, 30, 2, 30, 0, 1))] * 2,
    *[(n, str(n), date(2025, 1, n), datetime(2025, 1, n)) for n in range(1, 21)],
    (2**62, "NULL", date.max, datetime(9999, 12, 31)),
]
