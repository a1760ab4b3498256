"""Business rules that map dialer and order codes to the outcomes shown in the report."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgeline.functions.amounts import parse_effective_amount, parse_cents
from pledgeline.functions.columns import ColumnOrName, column
from pledgeline.settings import OutcomeRules

# Allowed values of the report's "reached" and "dropped" columns.
YES = "Ja"
NO = "Nee"
STILL_OPEN = "Loopt nog"

# Status ids in the order database and their labels in the report.
ORDER_PENDING = 1
ORDER_DROPPED = 2
ORDER_LAPSED = 3
ORDER_APPROVED = 4
ORDER_STATUS_LABELS = {
    ORDER_PENDING: "In afwachting...",
    ORDER_DROPPED: "Afval",
    ORDER_LAPSED: "Uitval",
    ORDER_APPROVED: "Goedgekeurd",
}


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def decode_codes(
    code: ColumnOrName, labels: Mapping, otherwise: object = None
) -> Column:
    """Map a code to its label, or to ``otherwise`` if it is null or unmapped."""
    code = column(code)
    return case_when(((code == key, label) for key, label in labels.items()), otherwise)


def split_value_by_code(
    value: ColumnOrName, code: ColumnOrName, codes: Collection
) -> tuple[Column, Column]:
    """Route the value to one of two columns: the first if code is in ``codes``, else the second."""
    in_codes = column(code).isin(*codes)
    return F.when(in_codes, column(value)), F.when(in_codes, None).otherwise(
        column(value)
    )


def is_reached(code: ColumnOrName, rules: OutcomeRules) -> Column:
    """Return whether the result code indicates a successful contact, or null for a null code."""
    return column(code).isin(*rules.reached_codes)


def classify_reached(
    code: ColumnOrName, sys_status: ColumnOrName, rules: OutcomeRules
) -> Column:
    """Return ``YES`` if contact was made, ``STILL_OPEN`` while the dialer retries, else ``NO``."""
    return (
        F.when(is_reached(code, rules), YES)
        .when(column(sys_status) == rules.open_sys_status, STILL_OPEN)
        .otherwise(NO)
    )


def classify_dropped(
    code: ColumnOrName,
    sys_status: ColumnOrName,
    raw_amounts: Iterable[ColumnOrName],
    rules: OutcomeRules,
) -> Column:
    """Return ``STILL_OPEN`` for open leads, ``YES`` for closed leads that churned, else ``NO``.

    Churn is a stop code, or an amount-changed code with any of the amounts below the minimum.
    """
    code = column(code)
    sys_status = column(sys_status)
    below_minimum = F.lit(False)
    for raw_amount in raw_amounts:
        below_minimum = below_minimum | (parse_cents(raw_amount) < rules.minimum_amount)
    is_churned = code.isin(*rules.stop_codes) | (
        (code == rules.amount_changed_code) & below_minimum
    )
    return (
        F.when(sys_status == rules.open_sys_status, STILL_OPEN)
        .when(sys_status.isNotNull() & is_churned, YES)
        .otherwise(NO)
    )


def outcome_columns(rules: OutcomeRules) -> dict[str, Column]:
    """Derive the report's five outcome columns from the lead columns."""
    code_col = "last_result_code"
    amount_cols = ("amount_override_raw", "amount_raw")
    drop_reason, remark = split_value_by_code("note", code_col, rules.reason_codes)
    return {
        "amount": parse_effective_amount(*amount_cols),
        "remark": remark,
        "drop_reason": drop_reason,
        "reached": classify_reached(code_col, "sys_status", rules),
        "dropped": classify_dropped(code_col, "sys_status", amount_cols, rules),
    }


def was_reached() -> Column:
    """Return whether contact was made. Requires the outcome columns."""
    return F.col("reached") == YES


def was_churned() -> Column:
    """Return whether the donor churned during the call. Requires the outcome columns."""
    return F.col("dropped") == YES


def was_retained() -> Column:
    """Return whether the donor was reached and retained. Requires the outcome columns."""
    return was_reached() & (F.col("dropped") == NO)


def has_final_outcome() -> Column:
    """Return whether the donor was reached and the lead is closed. Requires the outcome columns."""
    return was_reached() & (F.col("dropped") != STILL_OPEN)
