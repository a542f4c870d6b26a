"""Remittance advices that list the members each organisation is paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duesbook.operators.ledger import as_groups, build_ledgers
from duesbook.operators.organisations import PartnerLookup
from duesbook.operators.skew import HotKeys, skew_join
from duesbook.operators.statement import (
    ACCOUNT_KEY,
    explode_accounts,
    explode_credits,
    drop_placeholder_rows,
    key_by_account,
    get_active_organisations,
)
from duesbook.operators.timeline import apply_window_scans, running_sum
from duesbook.period import DECEMBER, REPORT_YEAR, Period
from duesbook.rules import Run
from duesbook.sources.exports import ExportFolder
from duesbook.sources.schemas import LONG, RATE, TEXT, build_schema
from duesbook.sources.scratch import materialize
from duesbook.sources.store import StoredTable
from duesbook.sources.tables import read_snapshot

ADVICES = StoredTable(
    "export/advices",
    build_schema(
        org_id=LONG,
        org_name=TEXT,
        line_no=LONG,
        role=TEXT,
        member_id=LONG,
        cohort=TEXT,
        postcode=TEXT,
        amount=RATE,
    ),
    "csv",
)


def remittance_advices(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    store_dir: str | None = None,
) -> DataFrame:
    """Export member-level statement detail for each branch and umbrella, and read it back.

    The CSV output is partitioned into ``organisation=<id>`` directories. A large organisation has
    several files, whose names sort in line order.
    """
    bounds = Period.of(year, period)
    snapshot = read_snapshot(spark, data_dir, check=True)
    lookup = PartnerLookup(snapshot.partners)
    ledger = materialize(build_ledgers(snapshot, [Run(bounds)], directory=lookup))
    lines = materialize(advice_lines(ledger, lookup.partners))
    sorted_df = lines.withColumn("organisation", col("org_id")).orderBy(
        "organisation", "line_no"
    )
    export = ExportFolder(spark, store_dir)
    with export.publish() as staging:
        staging.write(ADVICES, sorted_df, bounds, filed_by=["organisation"])
    return export.read(ADVICES, bounds)


def advice_lines(ledger: DataFrame, partners: DataFrame) -> DataFrame:
    """Return a numbered row for each member and role that a listed organisation is paid for."""
    entries = key_by_account(
        explode_credits(as_groups(ledger), ["member_id", "cohort", "postcode"])
    )
    key_counts = materialize(entries.groupBy(*ACCOUNT_KEY).count())
    accounts = explode_accounts(
        drop_placeholder_rows(get_active_organisations(partners))
    )
    credited = skew_join(
        accounts, key_counts, ACCOUNT_KEY, "left_semi", spread_by=["org_id"]
    )
    # As on the statement, an organisation's umbrella earnings override its branch earnings.
    overridden = credited.filter("role = 'umbrella'").selectExpr(
        "org_id", "'branch' AS role"
    )
    payable = materialize(credited.join(overridden, ["org_id", "role"], "left_anti"))

    hot_keys = HotKeys(key_counts, ACCOUNT_KEY, weight="count")
    lines = skew_join(
        entries, payable, ACCOUNT_KEY, "inner", spread_by=["member_id"], hot=hot_keys
    )
    lines = lines.selectExpr("*", "rate AS amount", "1L AS one").drop("account", "rate")
    numbered = apply_window_scans(
        lines, "org_id", ["role", "member_id"], line_no=running_sum("one")
    )
    return numbered.select(ADVICES.schema.names)
