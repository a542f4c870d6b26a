"""Classify members into the new and renewal cohorts.

Lines are always aggregated to one row per partner before being joined to another large table.
Map-side partial aggregation prevents skew, even when one account holds a third of all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from duesbook.functions import membership
from duesbook.operators.runs import explode_variants
from duesbook.operators.skew import broadcast_lookup
from duesbook.period import Period
from duesbook.rules import (
    NEW,
    RENEWAL,
    DEFAULT_COUNTING_RULES,
    CountingRules,
    NewMemberBasis,
    Run,
)
from duesbook.sources.tables import Snapshot


def membership_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines that bill a membership product, in any state."""
    membership_products = products.filter("membership_product").selectExpr(
        "id AS product_id"
    )
    join_condition = expr("membership_id = product_id")
    return lines.join(
        broadcast_lookup(membership_products), join_condition, "left_semi"
    )


def paid_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the paid lines that bill a membership product."""
    return membership_product_lines(lines.filter(membership.is_paid()), products)


def as_members(partners: DataFrame) -> DataFrame:
    """Rename the partner ``id`` to ``member_id``, the key used in output tables."""
    return partners.withColumnRenamed("id", "member_id")


def eligible_members(
    partners: DataFrame, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Return the partners whose status makes them eligible to be counted."""
    return as_members(partners.filter(membership.is_eligible(rules.accepted_reasons)))


def aggregate_per_member(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate lines to one row per ``member_id``, dropping lines with a null partner."""
    member_lines = lines.filter("partner IS NOT NULL").withColumnRenamed(
        "partner", "member_id"
    )
    return member_lines.groupBy("member_id").agg(*aggregates)


def first_paid_dates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the start date of each member's earliest paid line across all history."""
    return aggregate_per_member(
        paid_lines(lines, products), expr("min(date_from) AS first_paid")
    )


def cancellation_dates(lines: DataFrame) -> DataFrame:
    """Return each member's latest cancellation date across lines of any kind."""
    canceled = lines.filter("date_cancel IS NOT NULL")
    return aggregate_per_member(canceled, expr("max(date_cancel) AS cancellation_date"))


def first_paid_in_period(snapshot: Snapshot, period: Period) -> DataFrame:
    """Return members whose first paid line starts in the period. Returning members are not new."""
    known_lines = snapshot.lines.filter(membership.is_known(period))
    # A line that starts after the period cannot be a new member's first line.
    started_lines = known_lines.filter(membership.starts_by(period.new_to))
    first_paid = first_paid_dates(started_lines, snapshot.products)
    return first_paid.filter(membership.in_new_member_window("first_paid", period))


def covered_members(
    snapshot: Snapshot, period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Return members with a renewal line for the period. ``first_from`` is the earliest start."""
    renewals = snapshot.lines.filter(
        membership.is_known(period) & membership.renews(period, rules)
    )
    return aggregate_per_member(
        membership_product_lines(renewals, snapshot.products),
        expr("min(date_from) AS first_from"),
    )


def filter_eligible(
    members: DataFrame,
    partners: DataFrame,
    rules: CountingRules = DEFAULT_COUNTING_RULES,
) -> DataFrame:
    """Keep the members that exist in ``partners`` with an eligible status."""
    return members.join(eligible_members(partners, rules), "member_id", "left_semi")


def new_members(
    snapshot: Snapshot, period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Return eligible members whose first paid line starts in the period, with ``first_paid``."""
    return filter_eligible(
        first_paid_in_period(snapshot, period), snapshot.partners, rules
    )


def renewal_candidates(
    snapshot: Snapshot, period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Return eligible members with a renewal line, before excluding new and recent members."""
    return filter_eligible(
        covered_members(snapshot, period, rules), snapshot.partners, rules
    )


def line_aggregates(runs: Sequence[Run]) -> list[Column]:
    """Build the per-member line aggregates required by ``with_cohort``, two per run.

    Spark computes aggregates that are identical across runs only once.
    """
    aggregates = []
    for index, run in enumerate(runs):
        is_known = membership.is_known(run.period)
        first_paid = F.min(when(is_known & membership.is_paid(), col("date_from")))
        renewing = bool_or(is_known & membership.renews(run.period, run.rules))
        aggregates += [
            first_paid.alias(f"first_paid_{index}"),
            renewing.alias(f"renewing_{index}"),
        ]
    return aggregates


def with_cohort(members: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Explode partners with their ``line_aggregates`` to one row per run and assign a ``cohort``.

    Also adds ``run_index`` and the classification flags. Run settings are passed as data, so the
    generated code stays small enough to compile regardless of the number of runs.
    """
    array_exprs = [
        f"array({', '.join(f'{prefix}_{index}' for index in range(len(runs)))}) AS {prefix}_by_run"
        for prefix in ("first_paid", "renewing")
    ]
    run_settings = [
        {
            "run_index": index,
            "new_from": run.period.new_from,
            "new_to": run.period.new_to,
            "tenure_cutoff": run.period.tenure_cutoff,
            "accepted_reasons": list(run.rules.accepted_reasons),
            "by_creation": run.rules.new_by is NewMemberBasis.CREATION,
        }
        for index, run in enumerate(runs)
    ]
    join_date_expr = f"if(by_creation, {membership.CREATED_OR_START}, first_paid)"
    return (
        explode_variants(members.selectExpr("*", *array_exprs), run_settings)
        .select(
            "*",
            expr("first_paid_by_run[run_index] AS first_paid"),
            expr("renewing_by_run[run_index] AS renewing"),
            membership.is_eligible(col("accepted_reasons")).alias("eligible"),
            membership.has_tenure(col("tenure_cutoff")).alias("tenured"),
        )
        .selectExpr(
            "*",
            f"eligible AND {join_date_expr} BETWEEN new_from AND new_to AS is_new",
            "eligible AND renewing AND tenured AS may_renew",
        )
        .selectExpr(
            "*", f"if(is_new, '{NEW}', if(may_renew, '{RENEWAL}', NULL)) AS cohort"
        )
    )


def classify_members(snapshot: Snapshot, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run and counted partner, with ``run_index`` and ``cohort``.

    All runs share one scan and one shuffle of the lines, and one join to the partners.
    """
    histories = aggregate_per_member(
        _filter_relevant_lines(snapshot, runs), *line_aggregates(runs)
    )
    uses_creation_date = any(
        run.rules.new_by is NewMemberBasis.CREATION for run in runs
    )
    join_type = "left" if uses_creation_date else "inner"
    members = as_members(snapshot.partners).join(histories, "member_id", join_type)
    return with_cohort(members, runs).filter("is_new OR may_renew")


def compare_cohorts(
    snapshot: Snapshot, keep: Sequence[str] = (), **runs: Run
) -> DataFrame:
    """Return the members counted in any run, pivoted to one cohort column per run."""
    columns = [
        expr(f"max(cohort) FILTER (WHERE run_index = {index}) AS {name}")
        for index, name in enumerate(runs)
    ]
    return (
        classify_members(snapshot, list(runs.values()))
        .groupBy("member_id", *keep)
        .agg(*columns)
    )


def _filter_relevant_lines(snapshot: Snapshot, runs: Sequence[Run]) -> DataFrame:
    """Keep the lines relevant to any run, using predicates that can be pushed down to the scan."""
    state_filter = membership.is_paid()
    if any(run.rules.late_cancellations for run in runs):
        state_filter |= membership.is_canceled()
    periods = [run.period for run in runs]
    max_start_date = max(max(p.new_to, p.renewal_cutoff, p.renewal_to) for p in periods)
    lines = snapshot.lines.filter(state_filter & membership.starts_by(max_start_date))
    return membership_product_lines(lines, snapshot.products)


def member_cohorts(
    snapshot: Snapshot, period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Return one row per partner counted in the period, with their ``cohort``."""
    return classify_members(snapshot, [Run(period, rules)])


def renewed_members(
    snapshot: Snapshot, period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Return the renewal candidates who are not new and joined before the tenure cutoff."""
    members = member_cohorts(snapshot, period, rules)
    return members.filter(col("cohort") == RENEWAL).select("member_id")
