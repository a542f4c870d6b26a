"""Detect anomalous bonus claims relative to each recruiter's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    to_date,
    try_divide,
)

from duesbook.functions.money import AMOUNT, rounded_rate
from duesbook.operators import cohorts, payments
from duesbook.operators.organisations import PartnerLookup
from duesbook.rules import ACCOUNTING_START_DATE
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import Snapshot, read_snapshot, read_table

HISTORY_MONTHS = 24


def recruitment_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score each recruiter and month with recruits, for review before bonuses are paid.

    Two metrics are compared with the previous two years, each in standard deviations:

    * ``volume_score``: more recruits than ``expected`` from the recruiter's historical ratio to
      organic sign-ups, which controls for seasonality and the association's growth;
    * ``payment_score``: more recruits than usual with no recorded fee payment.

    ``score`` is the greater of the two, and a month is ``flagged`` at or above the threshold.
    """
    entries = read_table(spark, data_dir, "move_lines")
    recruit_counts = materialize(
        monthly_recruit_counts(read_snapshot(spark, data_dir), entries)
    )
    return score_recruit_counts(recruit_counts).withColumn(
        "flagged", col("score") >= threshold
    )


def monthly_recruit_counts(snapshot: Snapshot, entries: DataFrame) -> DataFrame:
    """Count new members per month and ``recruiter_id``, which is null if they have no recruiter.

    ``checkable`` counts members billed since the accounting start date, and ``unpaid`` the subset
    of those with no net payment in the ledger.
    """
    lines = cohorts.paid_lines(snapshot.lines, snapshot.products).filter(
        "date_from IS NOT NULL"
    )
    new_members = cohorts.aggregate_per_member(
        payments.as_billed_lines(lines).join(
            payments.receipts(entries), "line_id", "left"
        ),
        expr("trunc(min(date_from), 'month') AS month"),
        (to_date(F.min("create_date")) >= ACCOUNTING_START_DATE).alias("checkable"),
        expr("coalesce(sum(received), 0) <= 0 AS unpaid"),
    )
    counts = (
        cohorts.eligible_members(snapshot.partners)
        .join(new_members, "member_id")
        .groupBy("recruiting_organisation_id", "month")
        .agg(
            expr("count(*) AS recruits"),
            expr("count_if(checkable) AS checkable"),
            expr("count_if(checkable AND unpaid) AS unpaid"),
        )
    )
    recruit_counts = PartnerLookup(snapshot.partners).look_up(
        counts, "recruiting_organisation_id", "recruiter"
    )
    bonus = (col("recruits") * rounded_rate("recruiter_bonus")).cast(AMOUNT)
    return recruit_counts.select(
        "recruiter_id", "month", "recruits", bonus.alias("bonus"), "checkable", "unpaid"
    )


def score_recruit_counts(recruit_counts: DataFrame) -> DataFrame:
    """Score each recruiter's ``monthly_recruit_counts`` against earlier months only."""
    recruit_counts = recruit_counts.withColumn(
        "index", expr("year(month) * 12 + month(month)")
    )
    history_window = (
        Window.partitionBy("recruiter_id")
        .orderBy("index")
        .rangeBetween(-HISTORY_MONTHS, -1)
    )
    # The baseline is safe to broadcast: it has one row per calendar month at any data volume.
    with_baseline = (
        recruit_counts.filter("recruiter_id IS NOT NULL")
        .withColumn(
            "recruits_before", coalesce(F.sum("recruits").over(history_window), lit(0))
        )
        .join(broadcast(_compute_baseline(recruit_counts)), "index")
    )
    volume_score = _poisson_z_score(
        "recruits", "walk_ins", "recruits_before", "walk_ins_before"
    )
    payment_score = _poisson_z_score(
        "unpaid", "checkable", "unpaid_before", "checkable_before"
    )
    return with_baseline.select(
        "recruiter_id",
        "month",
        "recruits",
        expr("try_divide(recruits_before * walk_ins, walk_ins_before) AS expected"),
        "bonus",
        "unpaid",
        volume_score.alias("volume_score"),
        payment_score.alias("payment_score"),
    ).withColumn("score", greatest("volume_score", "payment_score"))


def _compute_baseline(recruit_counts: DataFrame) -> DataFrame:
    """Compute association-wide totals for each month and for its trailing history window."""
    monthly_totals = recruit_counts.groupBy("index").agg(
        # Add-one smoothing keeps months with no organic sign-ups comparable.
        expr("sum(if(recruiter_id IS NULL, recruits, 0)) + 1 AS walk_ins"),
        expr("sum(checkable) AS checkable"),
        expr("sum(unpaid) AS unpaid"),
    )
    trailing_sums = [
        expr(f"sum(if(age > 0, {name}, 0)) AS {name}_before")
        for name in ("walk_ins", "checkable", "unpaid")
    ]
    return (
        monthly_totals.withColumn(
            "age", expr(f"explode(sequence(0, {HISTORY_MONTHS}))")
        )
        .groupBy(expr("index + age AS index"))
        .agg(expr("sum(if(age = 0, walk_ins, 0)) AS walk_ins"), *trailing_sums)
    )


def _poisson_z_score(
    count: str, exposure: str, baseline_count: str, baseline_exposure: str
) -> Column:
    """Return how many standard deviations a rate is above its baseline, or 0 if there is no data.

    This is the signed root of the likelihood ratio for two Poisson rates. Unlike a plain z-score it
    accounts for a short history, and remains valid for the small counts that most recruiters have.
    """
    current = expr(count)
    baseline = expr(baseline_count)
    exposure_share = try_divide(
        expr(exposure), expr(exposure) + expr(baseline_exposure)
    )
    total = current + baseline

    def deviance_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))

    deviance = 2 * (
        deviance_term(current, total * exposure_share)
        + deviance_term(baseline, total * (1 - exposure_share))
    )
    signed_root = signum(current - total * exposure_share) * sqrt(
        greatest(deviance, lit(0.0))
    )
    return coalesce(signed_root, lit(0.0))
