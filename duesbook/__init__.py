"""Membership remittances on Spark: annual member eligibility and amounts owed per organisation."""

from duesbook.period import Period
from duesbook.rules import CountingRules, Run, StatementRules
from duesbook.sources.tables import Snapshot, Sources, read_snapshot

__all__ = [
    "CountingRules",
    "Period",
    "Run",
    "Snapshot",
    "Sources",
    "StatementRules",
    "read_snapshot",
]
