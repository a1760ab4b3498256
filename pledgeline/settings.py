"""Run configuration: the as-of time, the scope and the call centre's business rules."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class OutcomeRules:
    """Rules for interpreting the dialer's result codes and statuses."""

    confirmed_code: str = "100"
    amount_changed_code: str = "200"
    details_changed_code: str = "201"
    stop_codes: tuple[str, ...] = ("202", "204", "205", "206", "207", "208")
    other_contact_code: str = "300"
    open_sys_status: int = 1
    minimum_amount: int = 500
    attempt_limit: int = 6

    # Export codes for calls where no contact was made, and their labels in the report.
    voicemail_status: str = "VM"
    voicemail_label: str = "Voicemail"
    unanswered_statuses: tuple[str, ...] = ("GG", "IG")
    exhausted_status: str = "999"
    exhausted_label: str = "Max belpogingen 8"
    callback_status: str = "TB"
    callback_label: str = "Toekomstige terugbelafspraak"

    @property
    def reason_codes(self) -> tuple[str, ...]:
        """Result codes whose note explains why a donation was stopped or changed."""
        return (self.amount_changed_code, *self.stop_codes)

    @property
    def reached_codes(self) -> tuple[str, ...]:
        """Result codes indicating that the call reached a person."""
        return (
            self.confirmed_code,
            self.details_changed_code,
            self.other_contact_code,
            *self.reason_codes,
        )


@dataclass(frozen=True)
class RunSettings:
    """The parameters of one run.

    ``as_of`` is a naive local datetime, like every timestamp in the sources. No job reads the
    wall clock, so runs can be repeated or backfilled. ``days_back=None`` covers the full
    history.
    """

    as_of: datetime
    days_back: int | None = 28
    client_id: int = 11
    campaign_id: int = 18
    recording_base_url: str = "https://recordings.example/"
    rules: OutcomeRules = OutcomeRules()

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a local time without a zone")
        if self.days_back is not None and self.days_back < 0:
            raise ValueError("days_back must not be negative")

    @property
    def first_window_day(self) -> date | None:
        """The first date whose midnight falls within ``days_back`` days of ``as_of``."""
        if self.days_back is None:
            return None
        start = self.as_of - timedelta(days=self.days_back)
        return (
            start.date()
            if start.time() == time.min
            else start.date() + timedelta(days=1)
        )

    @property
    def whole_history(self) -> RunSettings:
        """A copy of these settings without a lookback limit."""
        return replace(self, days_back=None)

    @property
    def run_id(self) -> str:
        """A deterministic id, used to detect retries in a table's commit log.

        Every setting contributes to the id, so a run with different rules or a different recording
        URL is not treated as a retry.
        """
        payload = json.dumps(
            [self.recording_base_url, asdict(self.rules)], sort_keys=True
        )
        digest = hashlib.sha256(payload.encode()).hexdigest()[:12]
        days = "all" if self.days_back is None else self.days_back
        return (
            f"{self.as_of.isoformat()} days={days} "
            f"client={self.client_id} campaign={self.campaign_id} rules={digest}"
        )


# Used when a job is called without settings. Scheduled jobs pass their own.
DEFAULT_RUN_SETTINGS = RunSettings(as_of=datetime(2025, 1, 20, 12, 0))
