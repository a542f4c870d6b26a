"""Membership trends over time: spells, headcounts, retention and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, explode, expr, lead, lit

from duesbook.operators import coverage
from duesbook.operators.cohorts import paid_lines
from duesbook.operators.intervals import day_intervals, merge_intervals
from duesbook.operators.organisations import PartnerLookup, sum_by_branch
from duesbook.operators.runs import explode_variants
from duesbook.period import REPORT_YEAR
from duesbook.plans.members import paid_membership_lines
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_snapshot

# Members with at least this many consecutive years are assumed to renew at the same rate.
LONGEST_STREAK = 5


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's paid lines into continuous spells and compute the gaps between them."""
    lines = paid_membership_lines(spark, data_dir)
    return merge_intervals(day_intervals(lines), "partner").selectExpr(
        "partner",
        "number AS spell_no",
        "date_from_unix_date(start) AS spell_start",
        "date_from_unix_date(stop - 1) AS spell_end",
        "intervals AS line_count",
        "gap AS gap_days",
    )


def _month_index_expr(day: str) -> str:
    return f"year({day}) * 12 + month({day}) - 1"


def monthly_branch_headcount(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute month-end headcounts per branch through ``year``, with the year-over-year change.

    Headcount is a running sum of +1 at each spell's start and -1 at its end, so months are exploded
    per branch rather than per member.
    """
    snapshot = read_snapshot(spark, data_dir)
    month_intervals = (
        day_intervals(paid_lines(snapshot.lines, snapshot.products))
        .selectExpr(
            "partner AS id",
            f"{_month_index_expr('date_from')} AS start",
            f"least({_month_index_expr('date_add(date_to, 1)')}, {(year + 1) * 12}) AS stop",
        )
        .filter("start < stop")
    )
    member_deltas = (
        merge_intervals(month_intervals, "id")
        .join(snapshot.partners, "id")
        .selectExpr("*", "stack(2, start, 1, stop, -1) AS (since, step)")
    )
    branch_window = Window.partitionBy("branch_id").orderBy("since")
    branch_deltas = sum_by_branch(
        member_deltas, PartnerLookup(snapshot.partners), ["since"], step=col("step")
    )
    monthly_counts = (
        branch_deltas.withColumns(
            {
                "members": F.sum("step").over(branch_window),
                "until": lead("since").over(branch_window),
            }
        )
        .filter("members > 0")
        .withColumn("month", expr("explode(sequence(since, until - 1))"))
    )
    prior_year_window = (
        Window.partitionBy("branch_id").orderBy("month").rangeBetween(-12, -12)
    )
    yoy_change = col("members") - coalesce(
        F.max("members").over(prior_year_window), lit(0)
    )
    return monthly_counts.select(
        "branch_id",
        expr("last_day(make_date(month DIV 12, month % 12 + 1, 1)) AS month_end"),
        "members",
        yoy_change.alias("year_change"),
    )


def branch_member_movements(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count retained, new, returning and churned members per branch and year."""
    return coverage.branch_movements(read_snapshot(spark, data_dir), year)


def cohort_retention(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute yearly retention for each cohort of new members, split by whether they were recruited."""
    snapshot = read_snapshot(spark, data_dir)
    members = PartnerLookup(snapshot.partners).look_up(
        coverage.member_years(snapshot, year), "recruiting_organisation_id", "recruiter"
    )
    cohort_members = members.selectExpr(
        "years",
        "year(first_paid) AS first_year",
        "recruiter_id IS NOT NULL AS recruited",
        f"{coverage.years_between('year(first_paid) + 1', str(year))} AS later_years",
    ).selectExpr("*", "array_min(array_except(later_years, years)) AS first_gap")
    return (
        cohort_members.withColumn("year", explode("later_years"))
        .groupBy("first_year", "recruited", "year")
        .agg(
            expr("count(*) AS cohort_size"),
            expr("count_if(array_contains(years, year)) AS retained"),
            expr("count_if(first_gap IS NULL OR year < first_gap) AS unbroken"),
        )
        .withColumn("retention", expr("retained / cohort_size"))
    )


def _project_member_counts(
    counts: list[float], renewal_rates: list[float], years: int
) -> list[float]:
    """Project total members for each future year from counts and renewal rates per streak length."""
    totals = []
    for _ in range(years):
        renewed = [count * rate for count, rate in zip(counts, renewal_rates)]
        counts = [counts[0], *renewed[:-2], renewed[-2] + renewed[-1]]
        totals.append(sum(counts))
    return totals


def membership_projection(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, years_ahead: int = 5
) -> DataFrame:
    """Project each branch's future member count, assuming constant intake and renewal rates.

    Renewal rates are estimated across all branches, per streak length (consecutive covered years).
    """
    snapshot = read_snapshot(spark, data_dir)
    streaks = coverage.member_years(snapshot, year).withColumns(
        {
            "streak_before": coverage.streak(year - 1, LONGEST_STREAK),
            "streak": coverage.streak(year, LONGEST_STREAK),
        }
    )
    partner_lookup = PartnerLookup(snapshot.partners)
    counts = materialize(
        sum_by_branch(
            streaks, partner_lookup, ["streak_before", "streak"], members=lit(1)
        )
    )

    streak_lengths = range(1, LONGEST_STREAK + 1)
    renewal_rate_expr = expr("sum(if(streak > 0, members, 0)) / sum(members)")
    observed_rates = dict(
        counts.groupBy("streak_before").agg(renewal_rate_expr).collect()
    )
    rates = [observed_rates.get(length, 0.0) for length in streak_lengths]

    # The projection is linear, so compute it for one member per streak length and scale by count.
    unit_projections = [
        _project_member_counts(
            [float(length == initial_length) for length in streak_lengths],
            rates,
            years_ahead,
        )
        for initial_length in streak_lengths
    ]
    variants = [
        {
            "year": year + offset,
            "expected": element_at(lit(list(weights)), col("streak")),
        }
        for offset, weights in enumerate(zip(*unit_projections), start=1)
    ]
    return (
        explode_variants(counts.filter("streak > 0"), variants)
        .groupBy("branch_id", "year")
        .agg(expr("sum(members * expected) AS expected_members"))
    )
