"""Donor follow-up reporting on Spark: from dialer and order tables to a synchronised sheet."""

from pledgeline.settings import OutcomeRules, RunSettings
from pledgeline.sources.tables import Tables

__all__ = ["OutcomeRules", "RunSettings", "Tables"]
