"""Compute the years in which each member was covered, using the same criteria as renewals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, explode_outer, expr

from duesbook.operators.cohorts import as_members, paid_lines, aggregate_per_member
from duesbook.operators.organisations import PartnerLookup, sum_by_branch
from duesbook.period import REPORT_YEAR, Period
from duesbook.sources.tables import Snapshot

_CUTOFF_MONTH = Period.of(REPORT_YEAR).renewal_cutoff.month

# Coverage runs from the first year whose cutoff the line meets to the last year it extends into.
FIRST_COVERED_YEAR = f"year(date_from) + if(month(date_from) > {_CUTOFF_MONTH}, 1, 0)"
LAST_COVERED_YEAR = "year(date_sub(date_to, 1))"


def years_between(start_expr: str, end_expr: str) -> str:
    """Build SQL for an inclusive range of years. It is null, not descending, if start > end."""
    return f"CASE WHEN {start_expr} <= {end_expr} THEN sequence({start_expr}, {end_expr}) END"


def covered_years(last_year: int) -> Column:
    """Return the years a line covers up to ``last_year``, or null if there are none."""
    end_expr = (
        f"if({LAST_COVERED_YEAR} > {last_year}, {last_year}, {LAST_COVERED_YEAR})"
    )
    return expr(years_between(FIRST_COVERED_YEAR, end_expr))


def member_years(snapshot: Snapshot, last_year: int) -> DataFrame:
    """Return partners with a dated paid line, plus ``first_paid`` and the set of covered ``years``.

    The size of the set is bounded by the number of calendar years, not the number of lines.
    """
    lines = paid_lines(snapshot.lines, snapshot.products).filter(
        "date_from IS NOT NULL"
    )
    histories = aggregate_per_member(
        lines.withColumn("year", explode_outer(covered_years(last_year))),
        expr("min(date_from) AS first_paid"),
        expr("collect_set(year) AS years"),
    )
    return as_members(snapshot.partners).join(histories, "member_id")


def streak(year: int, max_length: int) -> Column:
    """Count the consecutive covered ``years`` ending in ``year``, capped at ``max_length``."""
    latest_gap = (
        f"array_max(array_except(sequence({year - max_length}, {year}), years))"
    )
    return expr(f"coalesce({year} - {latest_gap}, {max_length})")


def branch_movements(snapshot: Snapshot, last_year: int) -> DataFrame:
    """Count covered, retained, new, returning and lapsed members per branch and year."""
    year_range = years_between(
        "array_min(years)", f"least(array_max(years) + 1, {last_year})"
    )
    states = (
        member_years(snapshot, last_year)
        .withColumn("year", explode(expr(year_range)))
        .selectExpr(
            "*",
            "array_contains(years, year) AS now",
            "array_contains(years, year - 1) AS before",
            "year = array_min(years) AS is_first",
        )
        .filter("now OR before")
    )
    conditions = {
        "covered": "now",
        "kept": "now AND before",
        "joined": "is_first",
        "returned": "now AND NOT before AND NOT is_first",
        "lapsed": "NOT now",
    }
    counts = {name: expr(f"int({condition})") for name, condition in conditions.items()}
    return sum_by_branch(states, PartnerLookup(snapshot.partners), ["year"], **counts)
