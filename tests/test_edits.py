"""Test sheet version diffs, merges of user edits and worksheet syncs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pledgeline.plans.edits import (
    diff_sheet_cells,
    merge_edits,
    sheet_edit_merge,
    sheet_version_diff,
)
from pledgeline.plans.edits_sql import SHEET_EDIT_MERGE
from pledgeline.plans.worksheets import worksheet_refresh, worksheet_sync
from pledgeline.settings import DEFAULT_RUN_SETTINGS
from pledgeline.sinks.sheets import open_sheet
from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    counted_work,
    frame,
    stopping_at_commit,
    tuples,
    write_tables,
)
from tests.test_report import BASE_TABLES as ONE_DONOR


def sheet(spark, *rows: tuple[str, str, str]):
    numbered_rows = [(position, *row) for position, row in enumerate(rows, 2)]
    return frame(
        spark,
        "row_pos bigint, result_id string, status string, `a.b` string",
        numbered_rows,
    )


def test_diff_ignores_moved_rows_and_does_not_match_on_blank_ids(spark):
    old_df = sheet(spark, ("1", "x", ""), ("1", "x", ""), ("2", "y", ""), ("", "z", ""))
    new_df = sheet(
        spark, ("2", "y", ""), ("1", "X", ""), ("1", "x", ""), ("", "z ", "")
    )
    expected = [
        ("changed", 3, 3, "1", "status", "x", "X"),
        *(("removed", 5, None, "", name, "", None) for name in ("result_id", "a.b")),
        ("removed", 5, None, "", "status", "z", None),
        *(("added", None, 5, "", name, None, "") for name in ("result_id", "a.b")),
        ("added", None, 5, "", "status", None, "z "),
    ]
    assert_same_rows(diff_sheet_cells(old_df, new_df).collect(), expected)
    assert diff_sheet_cells(new_df, new_df).collect() == []


def test_diffs_any_two_published_versions(spark, awkward, tmp_path):
    tables = Tables.from_folder(spark, awkward)
    stored_sheet = open_sheet(tables, str(tmp_path), by_month=True)
    stored_sheet.import_if_new()
    stored_sheet.replace("edited", tables["report_sheet_edited"])
    latest_diff_df = sheet_version_diff(spark, tables, sheet_path=str(tmp_path))
    assert tuples(latest_diff_df) == tuples(sheet_version_diff(spark, tables))
    reverse_diff_df = sheet_version_diff(
        spark, tables, sheet_path=str(tmp_path), versions=(2, 1)
    )
    swapped_df = reverse_diff_df.select(
        "new_row_pos", "old_row_pos", "column_name", "new_text", "old_text"
    )
    assert tuples(swapped_df) == tuples(latest_diff_df.drop("change_kind", "result_id"))


def test_merge_preserves_edits_unless_sync_changed_same_cell(spark):
    original_df = sheet(spark, *((key, "old", "") for key in "12345"))
    synced_df = sheet(
        spark, *((key, "old" if key == "4" else "new", "") for key in "123456")
    )
    edited_rows = [
        ("1", "old", "note"),
        ("2", "mine", "note"),
        ("3", "new", ""),
        ("6", "", ""),
    ]
    merged_df, conflicts_df = merge_edits(
        original_df, sheet(spark, *edited_rows), synced_df
    )
    assert tuples(merged_df) == [
        (2, "1", "new", "note", "edited"),
        (3, "2", "new", "note", "conflict"),
        (4, "3", "new", "", "kept"),
        (6, "5", "new", "", "conflict"),
        (7, "6", "new", "", "kept"),
        (8, "6", "", "", "added"),
    ]
    assert tuples(conflicts_df) == [
        (3, "2", "changed", "status", "old", "mine", "new"),
        (6, "5", "removed", "status", "old", None, "new"),
    ]


def test_unedited_rows_require_only_one_shuffle_of_row_hashes(spark):
    rows = [(str(n), "old", "") for n in range(2_000)]
    original_df = sheet(spark, *rows)
    edited_df = sheet(spark, ("0", "mine", ""), *rows[1:])
    no_broadcast = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcast, counted_work(spark) as metrics:
        merged_rows, conflicts = map(
            tuples, merge_edits(original_df, edited_df, original_df)
        )
    unchanged_rows = [
        (position, *row, "kept") for position, row in enumerate(rows[1:], 3)
    ]
    assert (merged_rows, conflicts) == (
        [(2, "0", "mine", "", "edited"), *unchanged_rows],
        [],
    )
    assert metrics["shuffled"] < 2.1 * len(rows)


def test_merge_recovers_from_failure_before_or_after_commit(spark, awkward, tmp_path):
    paths = {"sheet_path": f"{tmp_path}/sheet", "output_path": f"{tmp_path}/conflicts"}
    for fail_after_commit in (False, True):
        with stopping_at_commit(2, fail_after_commit):
            sheet_edit_merge(spark, awkward, **paths)
    merged_df = sheet_edit_merge(spark, awkward, **paths)
    assert_matches_sql(merged_df, awkward, SHEET_EDIT_MERGE)
    conflicts_df = (
        VersionedTable(spark, paths["output_path"]).read().select("row_pos").distinct()
    )
    assert tuples(conflicts_df) == tuples(
        merged_df.filter("merge_action = 'conflict'").select("row_pos")
    )
    assert not conflicts_df.isEmpty()


NORTH_HEADER = ("status", "mine", "recruiter", "recruited_on", "result_id", "status")
SOUTH_HEADER = ("result_id", "recruited_on", "recruiter")
GRIDS = [
    ("north", 1, NORTH_HEADER),
    ("north", 5, ("?", "keep", "someone", "1-1-2025", "1")),
    ("south", 1, SOUTH_HEADER),
    ("south", 2, ("9", "1-1-2020", " ANN")),
    ("south", 3, ("8", "", "bob")),
    ("undated", 1, ("result_id", "recruiter")),
    ("undated", 2, ("1", "Cy")),
]


@pytest.fixture(scope="module")
def teams(tmp_path_factory) -> str:
    """Write tables with five leads from three recruiters, and worksheets with different headers."""
    recruiters = {"1": "Ann", "9": "Ann", "10": "ann ", "3": "Bob", "4": "Cy"}
    leads = [
        ONE_DONOR["leads"][0]
        | {"lead_pk": -int(key), "result_id": key, "recruiter": name}
        for key, name in recruiters.items()
    ]
    grids = [dict(zip(("sheet_name", "line_no", "cells"), row)) for row in GRIDS]
    tables = ONE_DONOR | {"leads": leads, "sheet_grids": grids}
    return write_tables(tmp_path_factory.mktemp("teams"), tables)


def test_refresh_updates_first_column_when_headers_are_duplicated(spark, teams):
    refreshed_df = worksheet_refresh(spark, teams).filter("refreshed")
    assert tuples(refreshed_df) == [
        ("north", 5, ("GG", "keep", "Ann", "30-12-2024", "1", ""), True)
    ]


def test_sync_appends_each_new_lead_to_one_worksheet_exactly_once(
    spark, teams, tmp_path
):
    with stopping_at_commit(3):
        worksheet_sync(spark, teams, output_path=str(tmp_path))
    first_run_df = worksheet_sync(spark, teams, output_path=str(tmp_path))
    assert tuples(first_run_df.filter("sync_action != 'kept'")) == [
        ("north", 5, ("GG", "keep", "Ann", "30-12-2024", "1", ""), "updated"),
        ("north", 6, ("GG", "", "ann ", "30-12-2024", "10", "GG"), "appended"),
        ("north", 7, ("GG", "", "Ann", "30-12-2024", "9", "GG"), "appended"),
        ("south", 4, ("3", "30-12-2024", "Bob"), "appended"),
    ]
    rerun_df = worksheet_sync(spark, teams, output_path=str(tmp_path))
    assert tuples(rerun_df.drop("sync_action")) == tuples(
        first_run_df.drop("sync_action")
    )

    unassigned_df, counts_df = (
        VersionedTable(spark, tmp_path / name).read() for name in ("unplaced", "counts")
    )
    assert tuples(unassigned_df.select("result_id", "recruiter")) == [("4", "Cy")]
    assert tuples(counts_df.filter("sheet_name != 'undated'")) == [
        ("north", 1, 4, 2, 1),
        ("north", 3, 12, 0, 2),
        ("south", 0, 0, 1, 1),
        ("south", 1, 3, 0, 2),
    ]


def test_sync_skips_write_when_report_is_empty(spark, teams, tmp_path, caplog):
    empty_campaign_settings = replace(DEFAULT_RUN_SETTINGS, campaign_id=0)
    result_df = worksheet_sync(
        spark, teams, empty_campaign_settings, output_path=str(tmp_path)
    )
    assert tuples(result_df) == [(*row, "kept") for row in GRIDS]
    assert "is empty" in caplog.text
    assert list(tmp_path.iterdir()) == []
