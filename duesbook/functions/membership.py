"""Counting rules expressed as predicates on partners, membership lines and ledger rows.

Period bounds are inlined as literals so predicates on source columns push down to the Parquet scan.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, expr, lit

from duesbook.period import Period
from duesbook.rules import (
    NEW,
    RENEWAL,
    DEFAULT_COUNTING_RULES,
    UNKNOWN,
    CountingRules,
    RemittanceBase,
    RenewalCriterion,
)

# The partner's archive reason id, or 0 if there is none.
ARCHIVE_REASON = "coalesce(inactive_id, 0)"

# The partner record's creation date, falling back to the membership start date.
CREATED_OR_START = "coalesce(CAST(create_date AS date), membership_start)"


def _between(column: str, start_date: date, end_date: date) -> Column:
    return expr(f"{column} >= DATE '{start_date}' AND {column} <= DATE '{end_date}'")


def is_eligible(
    reasons: Column | Sequence[int] = DEFAULT_COUNTING_RULES.accepted_reasons,
) -> Column:
    """Match partners who are active or archived for one of ``reasons``, excluding null statuses."""
    reasons = reasons if isinstance(reasons, Column) else lit(list(reasons))
    has_accepted_reason = array_contains(
        reasons.cast("array<long>"), expr(ARCHIVE_REASON)
    )
    return expr("active") | (expr("NOT active") & has_accepted_reason)


def is_person() -> Column:
    """Match partners who are individuals rather than organisations."""
    return expr("organisation_type_id IS NULL")


def has_tenure(cutoff: Column | date) -> Column:
    """Match partners who joined before ``cutoff`` and can therefore count as renewed."""
    return col("membership_start") < cutoff


def in_new_member_window(column: str, period: Period) -> Column:
    """Match join dates within the period's new-member window, bounds inclusive."""
    return _between(column, period.new_from, period.new_to)


def is_paid() -> Column:
    """Match lines whose state is exactly ``paid``; other spellings are excluded."""
    return expr("state = 'paid'")


def is_canceled() -> Column:
    """Match canceled lines."""
    return expr("state = 'canceled'")


def is_known(period: Period) -> Column:
    """Match lines created on or before the period's run day. Null creation dates always match."""
    if period.run_day is None:
        return lit(True)
    return expr(
        f"create_date IS NULL OR CAST(create_date AS date) <= DATE '{period.run_day}'"
    )


def starts_by(day: date) -> Column:
    """Match lines that start on or before ``day``."""
    return expr(f"date_from <= DATE '{day}'")


def ends_after(day: date) -> Column:
    """Match lines that end after ``day``."""
    return expr(f"date_to > DATE '{day}'")


def covers_year(period: Period) -> Column:
    """Match lines that start on or before the renewal cutoff and end after 1 January."""
    return starts_by(period.renewal_cutoff) & ends_after(period.year_start)


def in_renewal_window(period: Period) -> Column:
    """Match lines that start within the period's renewal window (the legacy renewal criterion).

    The April period also includes lines already active on 1 January, and requires all lines to end
    after that date.
    """
    starts_in_window = _between("date_from", period.renewal_from, period.renewal_to)
    if not period.is_advance:
        return starts_in_window
    return (starts_in_window | starts_by(period.year_start)) & ends_after(
        period.year_start
    )


def renews(period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES) -> Column:
    """Match membership product lines that make their partner a renewal candidate."""
    is_accepted = is_paid()
    if rules.late_cancellations:
        is_accepted |= is_canceled() & expr(f"date_cancel > DATE '{period.year_end}'")
    if rules.first_line_cutoff:
        # The earliest line starts by the cutoff if and only if at least one line does.
        is_accepted &= starts_by(period.renewal_cutoff)
    use_window = rules.renewal_test is RenewalCriterion.PERIOD_WINDOW
    return is_accepted & (
        in_renewal_window(period) if use_window else covers_year(period)
    )


def is_new() -> Column:
    """Match ledger rows for new members."""
    return expr(f"cohort = '{NEW}'")


def has_paid_by(cutoff: date) -> Column:
    """Match ledger rows whose latest payment date is non-null and on or before ``cutoff``."""
    return col("pay_date") <= cutoff


def is_recruit() -> Column:
    """Match ledger rows for new members with a known recruiter name."""
    return expr(f"cohort = '{NEW}' AND recruiter_name <> '{UNKNOWN}'")


def earns_remittance(rules: CountingRules = DEFAULT_COUNTING_RULES) -> Column:
    """Match ledger rows that earn branch and umbrella remittances. Recruits earn a bonus instead."""
    if rules.remittance_base is RemittanceBase.EVERYBODY:
        return lit(True)
    if rules.remittance_base is RemittanceBase.RENEWALS:
        return expr(f"cohort = '{RENEWAL}'")
    return ~is_recruit()
