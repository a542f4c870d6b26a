"""Build the ledger of counted members with their organisations and rates, per member or grouped.

A statement only needs member counts per cohort and combination of organisations. These *groups*
have the ledger's organisation columns, ``cohort``, a ``members`` count, and an ``earns`` flag for
whether they earn a remittance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get

from duesbook.functions.membership import earns_remittance
from duesbook.operators.cohorts import classify_members
from duesbook.operators.organisations import (
    LINKS,
    ORGANISATION_COLUMNS,
    PartnerLookup,
    resolve_members,
    resolve_organisations,
    with_own_parent,
)
from duesbook.operators.runs import label_names, with_labels
from duesbook.period import Period
from duesbook.rules import NEW, DEFAULT_COUNTING_RULES, CountingRules, Run
from duesbook.sources import schemas
from duesbook.sources.tables import Snapshot

_DERIVED_COLUMNS = {
    "new_member_id": f"CASE WHEN cohort = '{NEW}' THEN member_id END",
    "postcode": "zip",
    "created_date": "CAST(create_date AS date)",
    "start_date": "membership_start",
    "pay_date": "membership_pay_date",
}


def ledger_columns() -> list[Column]:
    """Return the ledger's column expressions for members with a cohort and organisations."""
    names = schemas.LEDGER.names
    return [expr(f"{_DERIVED_COLUMNS.get(name, name)} AS {name}") for name in names]


def build_ledgers(
    snapshot: Snapshot,
    runs: Sequence[Run],
    extra: Sequence[Column | str] = (),
    directory: PartnerLookup | None = None,
) -> DataFrame:
    """Build the ledgers of several runs in one pass, with the run labels as leading columns.

    Args:
        extra: additional columns to append from the member's own record.
        directory: organisation lookup to use if the snapshot holds only a subset of the partners.
    """
    directory = directory or PartnerLookup(snapshot.partners)
    resolved = resolve_members(
        classify_members(snapshot, runs), snapshot.partners, directory
    )
    return with_labels(resolved, runs).select(
        *label_names(runs), *ledger_columns(), *extra
    )


def build_ledger(
    snapshot: Snapshot, period: Period, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Build a ledger with one row per new or renewed member in the period."""
    return build_ledgers(snapshot, [Run(period, rules)])


def count_by_links(snapshot: Snapshot, runs: Sequence[Run]) -> DataFrame:
    """Count ``members`` by run, organisation links and cohort."""
    return count_members(classify_members(snapshot, runs))


def count_members(classified: DataFrame) -> DataFrame:
    """Count already classified members by ``run_index``, organisation links and ``cohort``.

    The recruiter only matters for new members, so it is nulled for the rest to reduce cardinality.
    """
    recruiter_expr = f"CASE WHEN cohort = '{NEW}' THEN recruiting_organisation_id END"
    return (
        with_own_parent(classified)
        .withColumn("recruiting_organisation_id", expr(recruiter_expr))
        .groupBy("run_index", *LINKS, "cohort")
        .agg(expr("count(*) AS members"))
    )


def resolve_groups(
    counts: DataFrame, directory: PartnerLookup, runs: Sequence[Run]
) -> DataFrame:
    """Convert the output of ``count_by_links`` into the ledger groups of each run."""
    groups = with_labels(resolve_organisations(counts, directory), runs)
    if len({run.rules.remittance_base for run in runs}) == 1:
        earns = earns_remittance(runs[0].rules)
    else:
        earns = get(array(*(earns_remittance(run.rules) for run in runs)), "run_index")
    columns = [*label_names(runs), *ORGANISATION_COLUMNS, "cohort", "members", "earns"]
    return groups.withColumn("earns", earns).selectExpr(*columns)


def ledger_groups(snapshot: Snapshot, runs: Sequence[Run]) -> DataFrame:
    """Return the ledger groups of each run, aggregating members before the organisation lookups."""
    return resolve_groups(
        count_by_links(snapshot, runs), PartnerLookup(snapshot.partners), runs
    )


def as_groups(
    ledger: DataFrame, rules: CountingRules = DEFAULT_COUNTING_RULES
) -> DataFrame:
    """Convert ledger rows to single-member groups."""
    return ledger.withColumns({"members": expr("1L"), "earns": earns_remittance(rules)})
