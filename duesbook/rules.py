"""Domain constants and business rules. Legacy and experimental rules are disabled by default."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import Enum

from duesbook.period import Period

# Values of partners.organisation_type_id.
BRANCH_TYPE = 1
UMBRELLA_TYPE = 7

# Statement sections, in display order.
BRANCH_TIER = 1
UMBRELLA_TIER = 2
TOTAL_TIER = 3

# Cohort labels, and placeholder values for result rows without an organisation.
NEW = "new"
RENEWAL = "renewal"
NO_ORGANISATION = 0
UNKNOWN = "unknown"
NO_UMBRELLA = "no umbrella"
TOTAL = "TOTAL"

# Earliest date for which the accounting data contains payment entries.
ACCOUNTING_START_DATE = date(2017, 11, 1)


class NewMemberBasis(Enum):
    """The date used to classify a member as new."""

    FIRST_PAID_LINE = "first_paid_line"
    CREATION = "creation"


class RenewalCriterion(Enum):
    """The condition a membership line must meet to count as a renewal."""

    COVERS_YEAR = "covers_year"
    PERIOD_WINDOW = "period_window"


class RemittanceBase(Enum):
    """The ledger rows that count towards branch and umbrella remittances."""

    UNRECRUITED = "unrecruited"
    RENEWALS = "renewals"
    EVERYBODY = "everybody"


class BonusMatch(Enum):
    """The join key used to match recruiter bonuses to statement rows."""

    NAME = "name"
    ID = "id"


@dataclass(frozen=True)
class CountingRules:
    """Rules for member eligibility, cohort assignment and remittances in a period.

    Attributes:
        accepted_reasons: reason IDs for which archived partners stay eligible; 0 is "no reason".
        late_cancellations: whether lines canceled after the year ended also count as renewals.
        first_line_cutoff: whether the earliest renewal line must start by the renewal cutoff.
    """

    accepted_reasons: tuple[int, ...] = (0, 2, 11)
    new_by: NewMemberBasis = NewMemberBasis.FIRST_PAID_LINE
    renewal_test: RenewalCriterion = RenewalCriterion.COVERS_YEAR
    late_cancellations: bool = False
    first_line_cutoff: bool = False
    remittance_base: RemittanceBase = RemittanceBase.UNRECRUITED


@dataclass(frozen=True)
class StatementRules:
    """Rules for selecting statement rows and allocating bonuses to them.

    Attributes:
        excluded_branches: IDs of records typed as branches that exist only for bookkeeping.
        bonus_tiers: the tiers eligible for recruitment bonuses.
        unknown_branch_row: whether to add a row that counts members without a branch.
    """

    excluded_branches: tuple[int, ...] = (254827,)
    bonus_match: BonusMatch = BonusMatch.NAME
    bonus_tiers: tuple[int, ...] = (BRANCH_TIER, UMBRELLA_TIER)
    unknown_branch_row: bool = False


DEFAULT_COUNTING_RULES = CountingRules()
DEFAULT_STATEMENT_RULES = StatementRules()


@dataclass(frozen=True)
class Run:
    """A reporting period and the counting rules applied to it.

    Multiple runs can share one scan of the membership lines. Their ``labels`` become the columns
    that identify each run's rows, so those runs must use the same label names and distinct values.
    """

    period: Period
    rules: CountingRules = DEFAULT_COUNTING_RULES
    labels: Mapping[str, int | str | date] = field(default_factory=dict)

    @classmethod
    def for_period(cls, period: Period) -> Run:
        """Create a run with the default rules, labelled with its ``year`` and ``period``."""
        return cls(period, labels=period.labels)
