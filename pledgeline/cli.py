"""Command-line interface. A failed job exits with a traceback and a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.catalog import JOBS, JOBS_BY_TOPIC, RUN_SCOPED_JOBS
from pledgeline.plans.sheet import export_sheet, import_sheet
from pledgeline.plans.sync import audit_run, sync_sheet
from pledgeline.session import build_session
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import open_sheet, build_write_metrics
from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.jdbc import Bound, JdbcTable, database_tables
from pledgeline.sources.literals import create_literal_table
from pledgeline.sources.schemas import SCHEMAS
from pledgeline.sources.tables import Tables
from pledgeline.sources.window import window_tables


def _days(text: str) -> int | None:
    return None if text == "all" else int(text)


def _bound(value: float | str) -> Bound:
    """Parse a JDBC partition bound. JSON has no temporal types, so those arrive as ISO strings."""
    if not isinstance(value, str):
        return value
    is_date = len(value) <= len(date.max.isoformat())
    return date.fromisoformat(value) if is_date else datetime.fromisoformat(value)


def load_jdbc_config(path: str) -> dict[str, JdbcTable]:
    """Load ``JdbcTable`` configs by table name from JSON, expanding ``${ENV_VARS}`` in options."""
    tables = {}
    for name, table_config in json.loads(
        Path(path).read_text(encoding="utf-8")
    ).items():
        options = table_config.pop("options", {})
        resolved_options = {
            key: Template(value).substitute(os.environ)
            for key, value in options.items()
        }
        bounds = tuple(map(_bound, table_config.pop("bounds", None) or ())) or None
        tables[name] = JdbcTable(
            **table_config, bounds=bounds, options=resolved_options
        )
    return tables


def _tables(
    spark: SparkSession, args: argparse.Namespace, run_settings: RunSettings | None
) -> Tables:
    """Load the source tables. With ``run_settings``, fetch only the JDBC rows its report needs."""
    if args.source:
        tables = Tables.from_folder(spark, args.source)
    else:
        sources = load_jdbc_config(args.databases)
        tables = (
            window_tables(spark, sources, run_settings)
            if run_settings
            else database_tables(spark, sources)
        )
        tables = tables.replacing(
            report_sheet=create_literal_table(spark, [], SCHEMAS["report_sheet"])
        )
    csv_paths = {
        "report_sheet": args.initial_csv,
        "report_sheet_edited": args.edited_csv,
    }
    sheets = {
        name: _read_saved_sheet(spark, path) for name, path in csv_paths.items() if path
    }
    return tables.replacing(**sheets) if sheets else tables


def _read_saved_sheet(spark: SparkSession, path: str) -> DataFrame:
    sheet_df = import_sheet(spark, path)
    return (
        sheet_df
        if "manual_note" in sheet_df.columns
        else sheet_df.withColumn("manual_note", F.lit(""))
    )


def _settings(args: argparse.Namespace) -> RunSettings:
    return RunSettings(
        as_of=args.as_of or datetime.now().replace(microsecond=0),
        days_back=args.days_back,
        client_id=args.client,
        campaign_id=args.campaign,
        recording_base_url=args.recording_base_url,
    )


def _sync(args: argparse.Namespace) -> None:
    settings = _settings(args)
    tables = _tables(build_session(args.master), args, settings)
    sheet = open_sheet(tables, args.sheet, by_month=args.by_month)
    commit = sync_sheet(tables, sheet, settings)
    if args.audit:
        audit_run(sheet, settings, args.audit)
    empty_metrics = build_write_metrics(0, 0)
    print(
        json.dumps(
            {name: commit.facts[name] for name in empty_metrics}
            if commit
            else empty_metrics
        )
    )


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "sheet_path": args.sheet,
        "output_path": args.output,
        "strict": args.strict,
        "versions": args.versions,
    }
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(set(job_kwargs) - set(job_params)):
        raise SystemExit(f"{args.job} does not take {' or '.join(unsupported)}")
    if "settings" in job_params:
        job_kwargs["settings"] = _settings(args)
    spark = build_session(args.master)
    run_settings = job_kwargs["settings"] if job in RUN_SCOPED_JOBS else None
    result_df = job(spark, _tables(spark, args, run_settings), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _export(args: argparse.Namespace) -> None:
    table = VersionedTable(build_session(args.master), args.sheet)
    sheet_df = table.read().drop(*table.last_write().partition_by)
    export_sheet(
        sheet_df.orderBy("row_pos"), args.folder, display_headers=args.display_headers
    )


def _history(args: argparse.Namespace) -> None:
    table = VersionedTable(build_session(args.master), args.table)
    for commit in table.history:
        print(
            json.dumps(
                {"version": commit.version, "run": commit.run_id, **commit.facts}
            )
        )


def _list(args: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )

    run_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    source_group = run_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with the source tables as <name>.parquet"
    )
    source_group.add_argument(
        "--databases", help="JSON file that says where each table is, for JDBC"
    )
    add_option = run_options.add_argument
    add_option("--initial-csv", help="CSV export of the sheet to start from")
    add_option(
        "--edited-csv", help="CSV export of the readers' edited copy of that sheet"
    )
    add_option(
        "--as-of",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    add_option(
        "--days-back",
        type=_days,
        default=DEFAULT_RUN_SETTINGS.days_back,
        help="a number of days, or 'all'",
    )
    add_option("--client", type=int, default=DEFAULT_RUN_SETTINGS.client_id)
    add_option("--campaign", type=int, default=DEFAULT_RUN_SETTINGS.campaign_id)
    add_option("--recording-base-url", default=DEFAULT_RUN_SETTINGS.recording_base_url)

    parser = argparse.ArgumentParser(
        prog="pledgeline", description="Donor follow-up reporting"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    sync_parser = subparsers.add_parser(
        "sync", parents=[run_options], help="merge the report into a sheet"
    )
    sync_parser.add_argument(
        "--sheet", required=True, help="where the sheet is published"
    )
    sync_parser.add_argument(
        "--by-month", action="store_true", help="store a new sheet by month"
    )
    sync_parser.add_argument(
        "--audit", help="table to which the run's audit row is added"
    )
    sync_parser.set_defaults(command=_sync)

    run_parser = subparsers.add_parser(
        "run", parents=[run_options], help="run any job by name"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--sheet", help="the published sheet, for jobs that read or change it"
    )
    run_parser.add_argument(
        "--output", help="where the job keeps its own tables, if it has any"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail a screening that sets leads aside"
    )
    run_parser.add_argument(
        "--versions", type=int, nargs=2, help="two versions of the sheet to compare"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result as Parquet (default: show its top)"
    )
    run_parser.set_defaults(command=_run)

    export_parser = subparsers.add_parser(
        "export", parents=[session_options], help="write a sheet as CSV files"
    )
    export_parser.add_argument("sheet")
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--display-headers", action="store_true", help="use the Dutch headings"
    )
    export_parser.set_defaults(command=_export)

    history_parser = subparsers.add_parser(
        "history", parents=[session_options], help="show a table's finished runs"
    )
    history_parser.add_argument("table")
    history_parser.set_defaults(command=_history)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pledgeline").setLevel(logging.INFO)
    args.command(args)
