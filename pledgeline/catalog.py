"""Registry of jobs by name. Each job takes a session and a source and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pledgeline.models import effects, forecast, notes, risk, segments
from pledgeline.plans import (
    calls,
    dialer,
    edits,
    estimates,
    identity,
    orders,
    quality,
    recruitment,
    report,
    sheet,
    staging,
    steps,
    sync,
    worksheets,
)
from pledgeline.streaming import calls as call_stream
from pledgeline.streaming import leads as lead_stream
from pledgeline.streaming import orders as order_stream
from pledgeline.streaming import recordings as recording_stream
from pledgeline.streaming import report as report_stream

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Report": [
        report.lead_report,
        report.report_full_rebuild,
        dialer.lead_extract,
        dialer.lead_outcomes,
        dialer.lead_last_call,
        dialer.latest_recordings,
        orders.crm_status_lookup,
        orders.crm_branch_lookup,
        staging.window_extract,
    ],
    "Sync": [
        sync.report_sync,
        sync.report_sync_by_month,
        sync.report_sync_catch_up,
        sync.report_backfill_merge,
        sync.sync_audit_summary,
        sync.sheet_change_log,
        sync.sheet_cell_patch,
        edits.sheet_version_diff,
        edits.sheet_edit_merge,
    ],
    "Sheet and worksheets": [
        sheet.sheet_window_read,
        sheet.sheet_date_repair,
        sheet.sheet_compaction,
        sheet.sheet_missed_closures,
        sheet.sheet_orphan_rows,
        sheet.sheet_status_pivot,
        sheet.sheet_csv_round_trip,
        worksheets.worksheet_import,
        worksheets.worksheet_unique_headers,
        worksheets.worksheet_consolidation,
        worksheets.worksheet_refresh,
        worksheets.worksheet_sync,
    ],
    "Data quality": [
        quality.lead_screening,
        quality.source_integrity_audit,
        quality.lead_field_profile,
        quality.dialer_crm_reconciliation,
        quality.result_id_conflicts,
        quality.stale_last_call_pointers,
        quality.inflated_call_counts,
        quality.recording_link_audit,
        identity.duplicate_lead_clusters,
        identity.recruiter_spelling_matches,
    ],
    "Calls": [
        calls.call_attempt_sequence,
        calls.call_attempt_yield,
        calls.call_hour_reach,
        calls.time_to_first_call,
        calls.open_lead_queue,
        calls.recording_review_sample,
        calls.agent_scorecard,
        calls.amount_revisions,
    ],
    "Recruitment and orders": [
        recruitment.weekly_branch_funnel,
        recruitment.calendar_rollup,
        recruitment.recruiter_scorecard,
        recruitment.recruiter_rolling_dropout,
        recruitment.top_drop_reasons,
        orders.orders_by_status,
        orders.parameterized_order_query,
        orders.crm_client_status_mix,
    ],
    "Estimates": [
        estimates.approx_rolling_leads_called,
        estimates.approx_lead_age_quantiles,
        estimates.approx_catch_all_values,
        estimates.approx_id_overlap,
    ],
    "Models": [
        risk.dropout_risk_model,
        risk.call_reach_model,
        effects.recruiter_agent_effects,
        segments.recruiter_segments,
        forecast.call_volume_forecast,
        notes.drop_reason_classifier,
        notes.note_themes,
    ],
    "Streams": [
        report_stream.stream_report_sync,
        report_stream.incremental_sync,
        lead_stream.stream_lead_intake,
        lead_stream.stream_uncalled_leads,
        call_stream.stream_call_counts,
        call_stream.stream_call_volume,
        call_stream.stream_agent_sessions,
        recording_stream.stream_recording_dedupe,
        recording_stream.stream_call_recording_match,
        order_stream.stream_crm_status_upsert,
    ],
    "Single steps": [
        func
        for name, func in inspect.getmembers(steps, inspect.isfunction)
        if func.__module__ == steps.__name__ and not name.startswith("_")
    ],
}

# Jobs that only need the database rows required for the current run's report.
RUN_SCOPED_JOBS: set[Job] = {
    report.lead_report,
    dialer.lead_extract,
    orders.crm_status_lookup,
    orders.crm_branch_lookup,
    staging.window_extract,
    sync.report_sync,
    sync.report_sync_by_month,
    sync.sync_audit_summary,
    sync.sheet_change_log,
    sync.sheet_cell_patch,
    edits.sheet_edit_merge,
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
