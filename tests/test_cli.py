"""Test the command-line interface."""

from __future__ import annotations

import json
from csv import DictWriter, reader
from datetime import date

import pytest

from pledgeline.catalog import JOBS
from pledgeline.cli import main, load_jdbc_config
from pledgeline.plans.orders_sql import status_lookup_sql
from pledgeline.plans.sheet import import_sheet
from pledgeline.plans.sync_sql import REPORT_SYNC, SYNC_AUDIT_SUMMARY
from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.schemas import DISPLAY_HEADERS
from pledgeline.sources.tables import Tables
from tests.support import assert_matches_sql, load_database, tuples, write_tables
from tests.test_report import BASE_TABLES as ONE_DONOR


def test_sync_then_history_and_export(spark, awkward, tmp_path, capsys):
    sheet_path, audit_path, csv_path = (
        str(tmp_path / name) for name in ("sheet", "audit", "csv")
    )
    run_args = ["--source", awkward, "--as-of", "2025-01-20T12:00"]
    main(
        ["sync", *run_args, "--sheet", sheet_path, "--by-month", "--audit", audit_path]
    )
    counts = json.loads(capsys.readouterr().out)
    assert_matches_sql(
        VersionedTable(spark, audit_path).read(), awkward, SYNC_AUDIT_SUMMARY
    )

    main(["history", sheet_path])
    assert (
        counts.items() <= json.loads(capsys.readouterr().out.splitlines()[-1]).items()
    )

    main(["export", sheet_path, csv_path, "--display-headers"])
    assert_matches_sql(import_sheet(spark, csv_path), awkward, REPORT_SYNC)


def test_bootstraps_sheet_from_csv_and_syncs_from_jdbc(spark, database, tmp_path):
    tables = Tables.from_folder(spark, write_tables(tmp_path / "files", ONE_DONOR))
    for name in ONE_DONOR:
        load_database(tables[name], database, name, {})
    config_path = tmp_path / "databases.json"
    csv_path = tmp_path / "saved.csv"
    config_path.write_text(
        json.dumps({name: {"url": database, "table": name} for name in ONE_DONOR})
    )
    with csv_path.open("w", newline="") as file:
        writer = DictWriter(file, ["Called back?", *reversed(DISPLAY_HEADERS.values())])
        writer.writeheader()
        writer.writerow({"Result ID": "76", "Status": "100"})
        writer.writerow(
            {"Result ID": "77", "Werfdatum": "30-12-2024", "Called back?": "yes"}
        )

    source_args = ["--databases", str(config_path), "--initial-csv", str(csv_path)]
    main(
        [
            "sync",
            *source_args,
            "--as-of",
            "2025-01-20T12:00",
            "--sheet",
            f"{tmp_path}/sheet",
        ]
    )
    sheet_df = VersionedTable(spark, f"{tmp_path}/sheet").read()
    assert tuples(
        sheet_df.select("row_pos", "result_id", "status", "Called back?")
    ) == [
        (2, "76", "100", ""),
        (3, "77", "GG", "yes"),
    ]

    main(["export", f"{tmp_path}/sheet", f"{tmp_path}/csv", "--display-headers"])
    with next(tmp_path.glob("csv/*.csv")).open(newline="") as file:
        assert next(reader(file)) == ["row_pos", *writer.fieldnames, "manual_note"]


def test_runs_job_by_name(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "crm_status_lookup",
            "--source",
            awkward,
            "--days-back",
            "all",
            "--save",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), awkward, status_lookup_sql("0001-01-01")
    )


def test_rejects_unsupported_job_option(awkward):
    with pytest.raises(SystemExit, match="lead_outcomes does not take sheet_path"):
        main(["run", "lead_outcomes", "--source", awkward, "--sheet", "somewhere"])


def test_lists_all_jobs(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(JOBS)


def test_reads_database_credentials_from_environment(tmp_path, monkeypatch):
    # This is a dummy password for the test.
    monkeypatch.setenv("DIALER_PASSWORD", "hunter2")
    table_config = {
        "url": "jdbc:x",
        "table": "t",
        "options": {"password": "${DIALER_PASSWORD}"},
    }
    (tmp_path / "databases.json").write_text(json.dumps({"leads": table_config}))
    tables = load_jdbc_config(str(tmp_path / "databases.json"))
    assert tables["leads"].properties["password"] == "hunter2"
