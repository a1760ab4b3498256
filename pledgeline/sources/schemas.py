"""Source table schemas and report column definitions."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Report columns in sheet order, mapped to the headers shown to users.
DISPLAY_HEADERS = {
    "result_id": "Result ID",
    "recruiter": "Werver",
    "agent_name": "FCC Agent",
    "recruited_on": "Werfdatum",
    "last_called_at": "Laatst gebeld",
    "branch": "Vestiging",
    "status": "Status",
    "status_label": "Status betekenis",
    "amount": "Donatiebedrag",
    "call_count": "Aantal keer gebeld",
    "remark": "Bijzonderheid",
    "drop_reason": "Afval/Omzetting reden",
    "reached": "Bereikt",
    "dropped": "Afval",
    "recording_url": "Voicelog",
    "crm_status": "Status MF",
    "iso_week": "Week geworven",
    "cal_month": "Maand geworven",
    "iso_year": "ISO Jaar",
    "iso_quarter": "ISO Kwartaal",
}
REPORT_COLUMNS = tuple(DISPLAY_HEADERS)
SHEET_CELL_COLUMNS = (*REPORT_COLUMNS, "manual_note")

_KEY_TYPE = LongType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_SHEET_SCHEMA = _schema(
    row_pos=_KEY_TYPE, **dict.fromkeys(SHEET_CELL_COLUMNS, _TEXT_TYPE)
)

SCHEMAS = {
    "leads": _schema(
        lead_pk=_KEY_TYPE,
        result_id=_TEXT_TYPE,
        recruiter=_TEXT_TYPE,
        recruited_on_raw=_TEXT_TYPE,
        amount_raw=_TEXT_TYPE,
        amount_override_raw=_TEXT_TYPE,
        note=_TEXT_TYPE,
        eligibility_marker=_TEXT_TYPE,
        sys_status=IntegerType(),
        last_result_code=_TEXT_TYPE,
        last_call_pk=_KEY_TYPE,
        imported_at=_TIMESTAMP_TYPE,
    ),
    "calls": _schema(
        call_pk=_KEY_TYPE,
        lead_pk=_KEY_TYPE,
        agent_pk=_KEY_TYPE,
        project_pk=_KEY_TYPE,
        finished_at=_TIMESTAMP_TYPE,
    ),
    "recordings": _schema(
        call_pk=_KEY_TYPE,
        project_pk=_KEY_TYPE,
        ended_at=_TIMESTAMP_TYPE,
        file_name=_TEXT_TYPE,
    ),
    "agents": _schema(
        agent_pk=_KEY_TYPE,
        first_name=_TEXT_TYPE,
        infix=_TEXT_TYPE,
        last_name=_TEXT_TYPE,
    ),
    "result_codes": _schema(
        campaign_id=_KEY_TYPE,
        result_code=_TEXT_TYPE,
        export_code=_TEXT_TYPE,
        caption=_TEXT_TYPE,
    ),
    "crm_orders": _schema(
        external_id=_TEXT_TYPE,
        branch_id=_KEY_TYPE,
        client_project_id=_KEY_TYPE,
        order_status_id=_KEY_TYPE,
        ordered_at=_TIMESTAMP_TYPE,
    ),
    "branches": _schema(id=_KEY_TYPE, name=_TEXT_TYPE),
    "client_projects": _schema(id=_KEY_TYPE, client_id=_KEY_TYPE),
    "crm_clients": _schema(id=_KEY_TYPE),
    "order_statuses": _schema(id=_KEY_TYPE),
    "report_sheet": _SHEET_SCHEMA,
    "report_sheet_edited": _SHEET_SCHEMA,
    "sheet_grids": _schema(
        sheet_name=_TEXT_TYPE, line_no=_KEY_TYPE, cells=ArrayType(_TEXT_TYPE)
    ),
}

# Users reorder the sheet and add their own columns, and a sync must preserve those changes.
FLEXIBLE_SCHEMA_TABLES = frozenset({"report_sheet", "report_sheet_edited"})
