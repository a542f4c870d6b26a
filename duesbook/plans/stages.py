"""Pipeline stages exposed as standalone jobs, for debugging incorrect results.

Stages are listed in execution order: sources, members, ledger, statement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from duesbook.functions import membership
from duesbook.operators import cohorts, ledger_checks, organisations, runs, statement
from duesbook.operators.ledger import ledger_groups
from duesbook.operators.organisations import PartnerLookup
from duesbook.period import DECEMBER, REPORT_YEAR, Period
from duesbook.plans.members import ledger_preview, paid_membership_lines
from duesbook.rules import (
    BRANCH_TIER,
    NO_ORGANISATION,
    TOTAL_TIER,
    UMBRELLA_TIER,
    UNKNOWN,
    Run,
)
from duesbook.sources import schemas
from duesbook.sources.tables import read_snapshot, read_table

_Step = Callable[[DataFrame, PartnerLookup], DataFrame]


def scan_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read partners (people and organisations) with schema validation."""
    return read_table(spark, data_dir, "partners", check=True)


def scan_membership_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read billed membership lines with schema validation."""
    return read_table(spark, data_dir, "membership_lines", check=True)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products with the number of lines referencing each."""
    lines = read_table(spark, data_dir, "membership_lines")
    return _with_usage_count(
        read_table(spark, data_dir, "products", check=True), lines, "membership_id"
    )


def scan_inactive_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inactive reasons with the number of partners, archived or not, referencing each."""
    reasons = read_table(spark, data_dir, "inactive_reasons", check=True)
    return _with_usage_count(
        reasons, read_table(spark, data_dir, "partners"), "inactive_id"
    )


def _with_usage_count(
    lookup_df: DataFrame, referencing_df: DataFrame, foreign_key: str
) -> DataFrame:
    usage = referencing_df.groupBy(col(foreign_key).alias("id")).agg(
        expr("count(*) AS used_by")
    )
    return lookup_df.join(usage, "id", "left").fillna({"used_by": 0})


def membership_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines for membership products, regardless of state."""
    snapshot = read_snapshot(spark, data_dir)
    return cohorts.membership_product_lines(snapshot.lines, snapshot.products)


def lines_with_bounds(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return each paid line's dates with the period bounds they are compared against."""
    lines = paid_membership_lines(spark, data_dir)
    dates = lines.selectExpr("id AS line_id", "date_from", "date_to")
    return runs.with_period_columns(dates, Period.of(year, period))


def covering_lines(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return paid lines that start on or before 31 August and end after 1 January."""
    return paid_membership_lines(spark, data_dir).filter(
        membership.covers_year(Period.of(year))
    )


def first_paid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of each paying member's earliest paid line."""
    snapshot = read_snapshot(spark, data_dir)
    return cohorts.first_paid_dates(snapshot.lines, snapshot.products)


def first_paid_in_window(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return members whose first paid line starts in the period, before the eligibility filter."""
    return cohorts.first_paid_in_period(
        read_snapshot(spark, data_dir), Period.of(year, period)
    )


def covered_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return members with a paid line covering the year, before the eligibility filter."""
    return cohorts.covered_members(read_snapshot(spark, data_dir), Period.of(year))


def eligible_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners who are active, or archived for an accepted reason."""
    members = cohorts.eligible_members(read_table(spark, data_dir, "partners"))
    return members.select("member_id", "active", "inactive_id")


def tenured_partners(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return partners who joined before July of the previous year."""
    has_tenure = membership.has_tenure(Period.of(year).tenure_cutoff)
    partners = read_table(spark, data_dir, "partners").filter(has_tenure)
    return cohorts.as_members(partners).select("member_id", "membership_start")


def member_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying partner's status, recorded start date and first paid date."""
    members = cohorts.as_members(read_table(spark, data_dir, "partners"))
    return members.join(first_paid_date(spark, data_dir), "member_id").select(
        "member_id", "active", "inactive_id", "membership_start", "first_paid"
    )


def candidates_not_new(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return renewal candidates excluding new members, before the tenure filter."""
    snapshot = read_snapshot(spark, data_dir)
    bounds = Period.of(year, period)
    new_members = cohorts.first_paid_in_period(snapshot, bounds)
    return cohorts.renewal_candidates(snapshot, bounds).join(
        new_members, "member_id", "left_anti"
    )


def counted_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return new and renewed members with their cohort."""
    members = cohorts.member_cohorts(
        read_snapshot(spark, data_dir), Period.of(year, period)
    )
    return members.select("member_id", "cohort")


def _apply_resolution_steps(
    spark: SparkSession, data_dir: str, *steps: _Step
) -> DataFrame:
    partners = read_table(spark, data_dir, "partners")
    lookup = PartnerLookup(partners)
    members = organisations.with_own_parent(cohorts.as_members(partners))
    for step in steps:
        members = step(members, lookup)
    return members


def resolve_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's two branch foreign keys and the resolved branch."""
    return _apply_resolution_steps(
        spark, data_dir, organisations.resolve_branch
    ).select("member_id", *organisations.BRANCH_LINKS, "branch_id", "branch_name")


def branch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remittance rate of each partner's branch."""
    members = _apply_resolution_steps(spark, data_dir, organisations.resolve_branch)
    return members.select("member_id", "branch_id", "branch_rate")


def resolve_recruiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's recruiter foreign key and the resolved recruiter."""
    return _apply_resolution_steps(
        spark, data_dir, organisations.resolve_recruiter
    ).select(
        "member_id", "recruiting_organisation_id", "recruiter_id", "recruiter_name"
    )


def bonus_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new-member bonus rate of each partner's recruiter."""
    members = _apply_resolution_steps(spark, data_dir, organisations.resolve_recruiter)
    return members.select("member_id", "recruiter_id", "bonus_rate")


def own_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback umbrella used when a partner has no branch; only branches have one."""

    def resolve_own_parent(members: DataFrame, lookup: PartnerLookup) -> DataFrame:
        return lookup.look_up(members, "own_parent_id", "upper")

    return _apply_resolution_steps(spark, data_dir, resolve_own_parent).selectExpr(
        "member_id",
        f"coalesce(upper_id, {NO_ORGANISATION}) AS umbrella_id",
        f"coalesce(upper_name, '{UNKNOWN}') AS umbrella_name",
    )


def resolve_umbrella(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's branch and the resolved umbrella."""
    steps = (organisations.resolve_branch, organisations.resolve_umbrella)
    members = _apply_resolution_steps(spark, data_dir, *steps)
    return members.select("member_id", "branch_id", "umbrella_id", "umbrella_name")


def umbrella_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remittance rate of each partner's umbrella."""
    steps = (organisations.resolve_branch, organisations.resolve_umbrella)
    return _apply_resolution_steps(spark, data_dir, *steps).select(
        "member_id", "umbrella_id", "umbrella_rate"
    )


def remittance_base(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return ledger rows that earn a remittance: all except recruited new members."""
    return ledger_preview(spark, data_dir, year, period).filter(
        membership.earns_remittance()
    )


def _compute_earnings(
    spark: SparkSession, data_dir: str, year: int, period: str
) -> DataFrame:
    run = Run(Period.of(year, period))
    return statement.aggregate_earnings(
        ledger_groups(read_snapshot(spark, data_dir), [run])
    )


def branch_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Aggregate members and remittance by ledger branch, whether or not on the statement."""
    earnings = _compute_earnings(spark, data_dir, year, period).filter(
        "role = 'branch'"
    )
    return earnings.selectExpr("org_id AS branch_id", "members", "amount AS remittance")


def umbrella_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Aggregate members and remittance by ledger umbrella, whether or not on the statement."""
    earnings = _compute_earnings(spark, data_dir, year, period).filter(
        "role = 'umbrella'"
    )
    return earnings.selectExpr(
        "org_id AS umbrella_id", "members", "amount AS remittance"
    )


def recruiter_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Aggregate the ledger's new members and bonuses by recruiter name and rate."""
    return ledger_checks.recruiter_totals(ledger_preview(spark, data_dir, year, period))


def _load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement.get_active_organisations(read_table(spark, data_dir, "partners"))


def branch_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active branches, excluding bookkeeping entries."""
    return _load_roster(spark, data_dir).filter(col("tier") == BRANCH_TIER)


def umbrella_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active umbrellas."""
    return _load_roster(spark, data_dir).filter(col("tier") == UMBRELLA_TIER)


def printed_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations shown on a statement: the roster without placeholder names."""
    return statement.drop_placeholder_rows(_load_roster(spark, data_dir))


def roster_remittances(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the full roster with member counts and remittances."""
    earnings = _compute_earnings(spark, data_dir, year, period)
    return statement.join_earnings(_load_roster(spark, data_dir), earnings).drop(
        "recruited", "bonus"
    )


def roster_bonuses(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the full roster with recruit counts and bonuses, joined on organisation name."""
    earnings = _compute_earnings(spark, data_dir, year, period)
    return statement.join_earnings(_load_roster(spark, data_dir), earnings).drop(
        "members", "remittance"
    )


def row_total(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the statement's organisation rows with all measures, without the grand total."""
    earnings = _compute_earnings(spark, data_dir, year, period)
    return statement.with_row_total(
        statement.join_earnings(printed_roster(spark, data_dir), earnings)
    )


def tiered_statement(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the branch, umbrella and grand total rows, each with its tier."""
    return statement.build_statement(
        read_snapshot(spark, data_dir), Period.of(year, period)
    )


def grand_total(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the grand total owed by the association."""
    statement_df = tiered_statement(spark, data_dir, year, period)
    return statement_df.filter(col("tier") == TOTAL_TIER).select(
        schemas.STATEMENT.names
    )


def statement_preview(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, period: str = DECEMBER
) -> DataFrame:
    """Return the statement in display order without storing the run."""
    return statement.sort_statement(tiered_statement(spark, data_dir, year, period))
