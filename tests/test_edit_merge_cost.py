"""Test that merging edits writes no extra copy of rows unchanged by both the sync and users."""

from __future__ import annotations

import pytest

from pledgeline.plans.edits import diff_sheet_cells, sheet_edit_merge
from pledgeline.sources.schemas import SHEET_CELL_COLUMNS
from tests.support import (
    LARGE_DATA_CONFIG,
    configured,
    counted_work,
    tuples,
    write_tables,
)
from tests.test_edits import sheet
from tests.test_report import BASE_TABLES as ONE_DONOR

NUM_ROWS = 5_000


def test_old_unedited_rows_are_written_only_to_the_published_sheet(spark, tmp_path):
    old_row = dict.fromkeys(SHEET_CELL_COLUMNS, "") | {"recruited_on": "1-1-2020"}
    rows = [
        old_row | {"row_pos": n + 2, "result_id": f"old {n}"}
        for n in range(NUM_ROWS + 1)
    ]
    versions = {"report_sheet": rows[:NUM_ROWS], "report_sheet_edited": rows}
    folder = write_tables(tmp_path, ONE_DONOR | versions)
    with counted_work(spark) as metrics:
        merged_df = sheet_edit_merge(spark, folder)
    tail_df = merged_df.filter(f"row_pos > {NUM_ROWS}").select(
        "row_pos", "merge_action"
    )
    assert tuples(tail_df) == [
        (NUM_ROWS + 1, "kept"),
        (NUM_ROWS + 2, "kept"),
        (NUM_ROWS + 3, "added"),
    ]
    assert metrics["written"] < 1.1 * NUM_ROWS
    assert metrics["read"] < 12.5 * NUM_ROWS


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONFIG], ids=["ordinary", "hot"])
def test_diff_matches_null_blank_and_duplicate_ids_regardless_of_skew(spark, settings):
    edge_case_rows = [*[(None, None, "")] * 15, *[("", "", "")] * 15, ("2", "x", "")]
    old_df = sheet(spark, *[("1", "x", "")] * 12, *edge_case_rows)
    new_df = sheet(
        spark, ("1", "y", ""), ("1", "z", ""), *[("1", "x", "")] * 11, *edge_case_rows
    )
    with configured(spark, settings):
        changes_df = diff_sheet_cells(old_df, new_df).filter("column_name = 'status'")
        assert tuples(changes_df) == [
            ("added", None, 3, "1", "status", None, "z"),
            ("changed", 13, 2, "1", "status", "x", "y"),
        ]
