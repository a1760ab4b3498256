"""Tests that the report and worksheets are never broadcast, regardless of their size on disk."""

from __future__ import annotations

import random
import re

import pytest

from pledgeline.operators.joins import enrich_left
from pledgeline.operators.skew import HOT_KEY_ROWS_SETTING
from pledgeline.plans import worksheets
from pledgeline.sources.schemas import SHEET_CELL_COLUMNS
from tests.support import (
    configured,
    counted_work,
    frame,
    explain_plan,
    tuples,
    write_tables,
)
from tests.test_report import BASE_TABLES as ONE_DONOR

SHEETS, NOTES, NOTE_BYTES = 5_000, 500, 40_000


def has_report_broadcast(plan: str) -> bool:
    return bool(
        re.search(r"BroadcastExchange\nInput \[2\]: \[result_id#\d+, [a-z]", plan)
    )


def capture_query_plans(
    monkeypatch: pytest.MonkeyPatch, writer_name: str
) -> dict[str, str]:
    """Capture query plans of DataFrames passed to the named writer, keyed by label or path."""
    plans = {}
    original_writer = getattr(worksheets, writer_name)

    def capture_and_write(df, target, *args):
        plans[target] = explain_plan(df)
        return original_writer(df, target, *args)

    monkeypatch.setattr(worksheets, writer_name, capture_and_write)
    return plans


def test_refresh_does_not_broadcast_report(spark, awkward, tmp_path, monkeypatch):
    plans = capture_query_plans(monkeypatch, "publish")
    grids_df = worksheets.worksheet_refresh(spark, awkward, output_path=str(tmp_path))
    assert not grids_df.filter("refreshed").isEmpty()
    assert not has_report_broadcast(plans[str(tmp_path)])


def test_sync_does_not_broadcast_report(spark, awkward, monkeypatch):
    plans = capture_query_plans(monkeypatch, "materialize")
    assert (
        not worksheets.worksheet_sync(spark, awkward)
        .filter("sync_action = 'updated'")
        .isEmpty()
    )
    assert not has_report_broadcast(plans["refreshed"])


@pytest.fixture(scope="module")
def copied_sheets(tmp_path_factory) -> str:
    """Write copies of one worksheet, some containing the same long synthetic note."""
    note = random.Random(0).randbytes(NOTE_BYTES // 2).hex()
    cell_values = {"result_id": "old", "recruiter": "Ann", "manual_note": note}
    rows = [(sheet_id, 1, list(SHEET_CELL_COLUMNS)) for sheet_id in range(SHEETS)]
    rows += [
        (sheet_id, 2, [cell_values.get(name, "") for name in SHEET_CELL_COLUMNS])
        for sheet_id in range(NOTES)
    ]
    grids = [
        {"sheet_name": str(sheet_id), "line_no": line_no, "cells": cells}
        for sheet_id, line_no, cells in rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("copies"), ONE_DONOR | {"sheet_grids": grids}
    )


@pytest.mark.parametrize(
    "job",
    [
        worksheets.worksheet_import,
        worksheets.worksheet_unique_headers,
        worksheets.worksheet_consolidation,
        worksheets.worksheet_refresh,
        worksheets.worksheet_sync,
    ],
)
def test_highly_compressible_rows_are_not_collected_to_driver(
    spark, copied_sheets, job
):
    with counted_work(spark) as metrics:
        job(spark, copied_sheets).write.format("noop").mode("append").save()
    assert metrics["collected"] < NOTES * NOTE_BYTES / 5


def test_shuffle_join_salts_hot_key_even_for_small_inputs(spark):
    skewed_df = frame(spark, "key string", [("hot",)] * 30 + [("lone",)])
    lookup_df = frame(spark, "key string, value int", [("hot", 1)])
    with configured(spark, {HOT_KEY_ROWS_SETTING: 12}):
        joined_df = enrich_left(
            skewed_df, lookup_df, ["key"], salt_from=skewed_df, shuffled=True
        )
    assert "Broadcast" not in explain_plan(joined_df)
    assert "_salt" in explain_plan(joined_df)
    assert tuples(joined_df) == [("hot", 1)] * 30 + [("lone", None)]
