"""Jobs that compute results under the association's legacy and experimental rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from duesbook.functions import membership
from duesbook.functions.money import AMOUNT, RATE
from duesbook.operators import cohorts
from duesbook.operators.ledger import build_ledger, ledger_groups
from duesbook.operators.organisations import PartnerLookup, override_rates
from duesbook.operators.runs import explode_variants, label_names
from duesbook.operators.statement import (
    build_statement,
    build_statements,
    aggregate_earnings,
    sort_statement,
    statement_from_earnings,
    statement_from_ledger,
)
from duesbook.operators.umbrella_lists import apply_tariff, map_umbrella_names
from duesbook.period import APRIL, DECEMBER, PERIODS, REPORT_YEAR, Period
from duesbook.plans.members import ledger_preview
from duesbook.rules import (
    BRANCH_TIER,
    RENEWAL,
    UMBRELLA_TIER,
    UNKNOWN,
    BonusMatch,
    CountingRules,
    NewMemberBasis,
    RemittanceBase,
    RenewalCriterion,
    Run,
    StatementRules,
)
from duesbook.sources import schemas
from duesbook.sources.scratch import materialize
from duesbook.sources.store import ResultStore, StoredTable
from duesbook.sources.tables import Snapshot, read_snapshot, read_table

# Bonus per recruit, in euros, used before per-organisation rates were introduced.
FLAT_BONUS = 3

# Product IDs that counted as memberships before the membership product flag was introduced.
LISTED_PRODUCTS = (2, 5, 6, 7, 205, 206, 207, 208)

# The 2017 renewal windows, with bounds overridden because invoices were sent early.
MOVED_WINDOWS = {
    "april_start": Period.of(2017, APRIL).with_bounds(renewal_from=date(2016, 11, 18)),
    "december_end": Period.of(2017, DECEMBER).with_bounds(renewal_to=date(2017, 11, 3)),
    "december_start": Period.of(2017, DECEMBER).with_bounds(renewal_from=5),
}

BY_WINDOW = CountingRules(renewal_test=RenewalCriterion.PERIOD_WINDOW)
LATE_CANCELLATIONS = CountingRules(late_cancellations=True)
RENEWALS_ONLY = CountingRules(remittance_base=RemittanceBase.RENEWALS)

LISTED_PARTNERS = StoredTable(
    "product_list_partners", schemas.build_schema(partner=schemas.LONG)
)


def _with_september_tenure_cutoff(period: Period) -> Period:
    return period.with_bounds(tenure_cutoff=date(period.year - 1, 9, 1))


def _get_renewal_lines_per_run(lines: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return one row per line and run in which it counts as a renewal, with the run's labels."""
    predicates = [membership.renews(run.period, run.rules) for run in runs]
    variants = [
        {**run.labels, "renews": predicate} for run, predicate in zip(runs, predicates)
    ]
    # Pre-filter on the OR of all predicates so that the scan can skip other years.
    return explode_variants(lines.filter(reduce(or_, predicates)), variants).filter(
        "renews"
    )


def _get_candidates_per_run(snapshot: Snapshot, runs: Sequence[Run]) -> DataFrame:
    label_cols = label_names(runs)
    lines = cohorts.membership_product_lines(snapshot.lines, snapshot.products)
    candidates = (
        _get_renewal_lines_per_run(lines, runs)
        .groupBy(*label_cols, col("partner").alias("member_id"))
        .agg(expr("min(date_from) AS first_from"))
    )
    return cohorts.filter_eligible(candidates, snapshot.partners).select(
        *label_cols, "member_id", "first_from"
    )


def _build_window_runs(year: int) -> list[Run]:
    return [Run(Period.of(year, name), BY_WINDOW, {"period": name}) for name in PERIODS]


def new_members_by_creation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return new members based on record creation date, without requiring a payment."""
    members = cohorts.eligible_members(read_table(spark, data_dir, "partners"))
    join_dates = members.select(
        "member_id", expr(membership.CREATED_OR_START).alias("joined")
    )
    return join_dates.filter(
        membership.in_new_member_window("joined", Period.of(year, period))
    )


def renewals_by_period_window(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return renewal candidates using separate start date windows for April and December."""
    return _get_candidates_per_run(
        read_snapshot(spark, data_dir), _build_window_runs(year)
    )


def period_overrides(
    spark: SparkSession, data_dir: str, scenarios: Mapping[str, Period] = MOVED_WINDOWS
) -> DataFrame:
    """Return renewal candidates per scenario, each a period with an overridden renewal bound.

    Use ``Period.with_bounds`` to override a bound with a fixed date or a month offset.
    """
    runs = []
    for name, period in scenarios.items():
        window_bounds = {
            "renewal_from": period.renewal_from,
            "renewal_to": period.renewal_to,
        }
        runs.append(Run(period, BY_WINDOW, {"scenario": name, **window_bounds}))
    return _get_candidates_per_run(read_snapshot(spark, data_dir), runs).select(
        "scenario", "member_id", "renewal_from", "renewal_to", "first_from"
    )


def renewals_by_first_line_cutoff(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return renewal candidates whose earliest line in the period's window starts by 31 August."""
    rules = replace(BY_WINDOW, first_line_cutoff=True)
    snapshot = read_snapshot(spark, data_dir)
    return cohorts.renewal_candidates(snapshot, Period.of(year, period), rules)


def renewals_with_late_cancellations(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return renewals including lines canceled in a later year, flagging the members this adds."""
    report_period = Period.of(year, period)
    members = cohorts.compare_cohorts(
        read_snapshot(spark, data_dir),
        strict=Run(report_period),
        lenient=Run(report_period, LATE_CANCELLATIONS),
    )
    renewals = members.filter(col("lenient") == RENEWAL)
    return renewals.selectExpr("member_id", "strict IS NULL AS by_cancellation")


def lines_by_product_list(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    product_ids: Sequence[int] = LISTED_PRODUCTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the paid lines for the given products within each period's renewal window.

    Also writes the distinct partners of those lines to the store, partitioned by period.
    """
    runs = _build_window_runs(year)
    lines = read_table(spark, data_dir, "membership_lines")
    renewal_lines = _get_renewal_lines_per_run(
        lines.filter(col("membership_id").isin(*product_ids)), runs
    )
    partners = renewal_lines.select(
        lit(year).alias("year"), "period", "partner"
    ).distinct()
    with ResultStore(spark, store_dir).publish() as txn:
        txn.write_runs(LISTED_PARTNERS, partners, [run.period for run in runs])
    return renewal_lines.selectExpr(
        "period", "id AS line_id", "partner", "membership_id", "date_from", "date_to"
    )


def recruiter_fallback(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return each new member's recruiter, with the legacy fallback to the home branch."""
    snapshot = read_snapshot(spark, data_dir)
    first_paid = cohorts.first_paid_in_period(snapshot, Period.of(year, period))
    members = cohorts.eligible_members(snapshot.partners).join(
        first_paid, "member_id", "left_semi"
    )
    partner_lookup = PartnerLookup(snapshot.partners)
    members = partner_lookup.look_up(
        members, "recruiting_organisation_id", "recruiting"
    )
    return partner_lookup.look_up(members, "department_id", "default").selectExpr(
        "member_id",
        f"coalesce(recruiting_name, default_name, '{UNKNOWN}') AS recruiter_name",
        f"CAST({FLAT_BONUS} AS {RATE}) AS bonus_rate",
    )


def renewal_only_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return branch and umbrella remittance totals under the legacy renewals-only rule."""
    run = Run(Period.of(year, period), RENEWALS_ONLY)
    earnings = aggregate_earnings(ledger_groups(read_snapshot(spark, data_dir), [run]))
    return earnings.filter("role <> 'recruiter'").selectExpr(
        "role AS level", "org_id", "members", "amount AS remittance"
    )


def umbrella_by_mapping(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Look up each ledger member's umbrella in the manually maintained branch mapping."""
    mapping = read_table(spark, data_dir, "umbrella_mapping")
    mapped_ledger = map_umbrella_names(
        ledger_preview(spark, data_dir, year, period), mapping
    )
    return mapped_ledger.select("member_id", "branch_id", "postcode", "umbrella_name")


def umbrella_id_by_name(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Count members and branches per mapped umbrella name, with its ID from the tariff, if any."""
    umbrella_counts = (
        umbrella_by_mapping(spark, data_dir, year, period)
        .groupBy("umbrella_name")
        .agg(expr("count(*) AS members"), expr("count(DISTINCT branch_id) AS branches"))
    )
    counts_with_tariff = apply_tariff(
        umbrella_counts, read_table(spark, data_dir, "umbrella_tariff")
    )
    return counts_with_tariff.select(
        "umbrella_name", "umbrella_id", "members", "branches"
    )


def _with_mapped_umbrellas(
    spark: SparkSession, data_dir: str, ledger: DataFrame
) -> DataFrame:
    mapped_ledger = map_umbrella_names(
        ledger, read_table(spark, data_dir, "umbrella_mapping")
    )
    return apply_tariff(mapped_ledger, read_table(spark, data_dir, "umbrella_tariff"))


def umbrella_rate_by_tariff(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return each member's mapped umbrella and tariff rate alongside the current ledger values."""
    ledger = ledger_preview(spark, data_dir, year, period).selectExpr(
        "*",
        "umbrella_id AS ledger_umbrella_id",
        "umbrella_rate AS ledger_umbrella_rate",
    )
    return _with_mapped_umbrellas(spark, data_dir, ledger).select(
        "member_id",
        "umbrella_name",
        "umbrella_id",
        "umbrella_rate",
        "ledger_umbrella_id",
        "ledger_umbrella_rate",
    )


def statement_with_mapped_umbrellas(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Build the statement using the legacy umbrella mapping instead of each branch's parent."""
    snapshot = read_snapshot(spark, data_dir)
    ledger = build_ledger(snapshot, Period.of(year, period))
    mapped_ledger = _with_mapped_umbrellas(spark, data_dir, ledger)
    return sort_statement(statement_from_ledger(mapped_ledger, snapshot.partners))


def unknown_branch_bucket(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Build the statement with an ``unknown`` row that counts members without a branch."""
    snapshot = read_snapshot(spark, data_dir)
    rules = StatementRules(unknown_branch_row=True)
    return sort_statement(
        build_statement(snapshot, Period.of(year, period), rules=rules)
    )


def statement_bonus_by_id(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Build the statement with bonuses joined on recruiter ID instead of the non-unique name."""
    snapshot = read_snapshot(spark, data_dir)
    rules = StatementRules(bonus_match=BonusMatch.ID)
    return sort_statement(
        build_statement(snapshot, Period.of(year, period), rules=rules)
    )


def statement_with_overrides(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    flat_bonus: float = FLAT_BONUS,
) -> DataFrame:
    """Build the statement with a flat bonus, rate overrides and a September tenure cutoff."""
    snapshot = read_snapshot(spark, data_dir)
    overrides = read_table(spark, data_dir, "rate_overrides")
    snapshot = replace(
        snapshot, partners=override_rates(snapshot.partners, overrides, flat_bonus)
    )
    return sort_statement(
        build_statement(
            snapshot, _with_september_tenure_cutoff(Period.of(year, period))
        )
    )


def statement_by_tier(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Build two statement variants: umbrellas only, and bonuses paid only to branches."""
    snapshot = read_snapshot(spark, data_dir)
    earnings = materialize(
        aggregate_earnings(ledger_groups(snapshot, [Run(Period.of(year, period))]))
    )
    default_statement = statement_from_earnings(earnings, snapshot.partners)
    umbrella_statement = default_statement.filter(col("tier") == UMBRELLA_TIER)
    rules = StatementRules(bonus_tiers=(BRANCH_TIER,))
    branch_bonus_statement = statement_from_earnings(earnings, snapshot.partners, rules)
    statements = umbrella_statement.selectExpr(
        "'umbrellas_only' AS variant", "*"
    ).unionByName(
        branch_bonus_statement.selectExpr("'branch_bonus_only' AS variant", "*")
    )
    return sort_statement(statements, ["variant"])


def rule_version_comparison(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Build statements for six rule versions in one pass to compare the cost of rule changes.

    ``difference`` is an organisation's total minus its total under the current rules.
    """
    report_period = Period.of(year, period)
    rule_versions = {
        "current": Run(report_period),
        "september_tenure": Run(_with_september_tenure_cutoff(report_period)),
        "renewals_only": Run(report_period, RENEWALS_ONLY),
        "count_twice": Run(
            report_period, CountingRules(remittance_base=RemittanceBase.EVERYBODY)
        ),
        "late_cancellations": Run(report_period, LATE_CANCELLATIONS),
        "new_by_creation": Run(
            report_period, CountingRules(new_by=NewMemberBasis.CREATION)
        ),
    }
    runs = [
        replace(run, labels={"rule_name": name}) for name, run in rule_versions.items()
    ]
    current_total = F.max(expr("if(rule_name = 'current', total, NULL)"))
    difference = col("total") - current_total.over(Window.partitionBy("org_id"))
    statements = build_statements(read_snapshot(spark, data_dir), runs)
    return statements.withColumn("difference", difference.cast(AMOUNT)).drop("tier")
