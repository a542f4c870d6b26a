"""Build the statement: the amount owed to each branch and umbrella, and the grand total.

Runs computed in a single pass are kept separate by grouping on their ``label_columns``. Rows keep
their ``tier`` column until ``sort_statement`` drops it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collate, expr, lit

from duesbook.functions.money import AMOUNT
from duesbook.operators.ledger import as_groups, count_by_links, resolve_groups
from duesbook.operators.organisations import PartnerLookup
from duesbook.operators.runs import explode_variants
from duesbook.operators.skew import skew_join
from duesbook.period import Period
from duesbook.rules import (
    BRANCH_TIER,
    BRANCH_TYPE,
    NEW,
    NO_ORGANISATION,
    NO_UMBRELLA,
    DEFAULT_COUNTING_RULES,
    DEFAULT_STATEMENT_RULES,
    TOTAL,
    TOTAL_TIER,
    UMBRELLA_TIER,
    UMBRELLA_TYPE,
    UNKNOWN,
    BonusMatch,
    CountingRules,
    Run,
    StatementRules,
)
from duesbook.sources.tables import Snapshot

COUNT_COLUMNS = ("members", "recruited")
MEASURE_COLUMNS = ("members", "remittance", "recruited", "bonus", "total")
# Join key for earnings: the role and the organisation's id (or its name, for name-matched bonuses).
ACCOUNT_KEY = ("role", "account")


def explode_credits(groups: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Unpivot each group to one ``rate`` row per credited ``role``: branch, umbrella or recruiter.

    Renewals show a bonus rate in the ledger, but only new members earn it.
    """
    unpivoted_df = groups.selectExpr(
        *passthrough_columns,
        f"""stack(3,
            'branch',    earns,            branch_id,    NULL,           branch_rate,
            'umbrella',  earns,            umbrella_id,  NULL,           umbrella_rate,
            'recruiter', cohort = '{NEW}', recruiter_id, recruiter_name, bonus_rate
        ) AS (role, credited, org_id, recruiter_name, rate)""",
    )
    return unpivoted_df.filter("credited").drop("credited")


def aggregate_earnings(
    groups: DataFrame, label_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum ``members`` and the ``amount`` earned per organisation and ``role``.

    A single aggregation covers all three roles. The amount is null for a branch without a rate.
    """
    return (
        explode_credits(groups, [*label_columns, "members"])
        .groupBy(*label_columns, "role", "org_id", "recruiter_name")
        .agg(
            expr("sum(members) AS members"),
            expr(f"CAST(sum(members * rate) AS {AMOUNT}) AS amount"),
        )
    )


def get_active_organisations(
    partners: DataFrame, rules: StatementRules = DEFAULT_STATEMENT_RULES
) -> DataFrame:
    """Return the active umbrellas and non-excluded branches, including those with no members."""
    org_type = col("organisation_type_id")
    is_branch = (org_type == BRANCH_TYPE) & ~col("id").isin(*rules.excluded_branches)
    return partners.filter(
        col("active") & (is_branch | (org_type == UMBRELLA_TYPE))
    ).selectExpr(
        f"if(organisation_type_id = {BRANCH_TYPE}, {BRANCH_TIER}, {UMBRELLA_TIER}) AS tier",
        "id AS org_id",
        "name AS org_name",
    )


def _account_column(name_column: str, rules: StatementRules) -> Column:
    match_by_name = f"role = 'recruiter' AND {rules.bonus_match is BonusMatch.NAME}"
    return expr(f"if({match_by_name}, {name_column}, string(org_id)) AS account")


def key_by_account(
    earnings: DataFrame, rules: StatementRules = DEFAULT_STATEMENT_RULES
) -> DataFrame:
    """Key credits or earnings by ``ACCOUNT_KEY`` instead of by organisation."""
    return earnings.select("*", _account_column("recruiter_name", rules)).drop(
        "org_id", "recruiter_name"
    )


def explode_accounts(
    organisations: DataFrame, rules: StatementRules = DEFAULT_STATEMENT_RULES
) -> DataFrame:
    """Explode each organisation into one row per ``ACCOUNT_KEY`` it can be paid from."""
    role, tier = col("role"), col("tier")
    return (
        organisations.selectExpr(
            "*", "explode(array('branch', 'umbrella', 'recruiter')) AS role"
        )
        .filter((role != "branch") | (tier == BRANCH_TIER))
        .filter((role != "recruiter") | tier.isin(*rules.bonus_tiers))
        .select("*", _account_column("org_name", rules))
    )


def join_earnings(
    organisations: DataFrame,
    earnings: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
    label_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``members``, ``remittance``, ``recruited`` and ``bonus`` to each organisation.

    Umbrella earnings take precedence, so a branch that is the parent of another branch shows those
    instead of its branch earnings. When bonuses are matched by name, organisations that share a
    name each receive the combined bonus.
    """
    join_keys = [*label_columns, *ACCOUNT_KEY]
    account_totals = (
        key_by_account(earnings, rules)
        .groupBy(*join_keys)
        .agg(expr("sum(members) AS heads"), expr("sum(amount) AS amount"))
    )

    def sum_first_matching_role(measure: str, *roles: str) -> str:
        cases = (
            f"WHEN bool_or(role = '{role}' AND heads > 0)"
            f" THEN sum({measure}) FILTER (WHERE role = '{role}')"
            for role in roles
        )
        return f"CASE {' '.join(cases)} ELSE 0 END"

    return (
        skew_join(
            explode_accounts(organisations, rules),
            account_totals,
            join_keys,
            spread_by=["org_id"],
        )
        .groupBy(*organisations.columns)
        .agg(
            expr(sum_first_matching_role("heads", "umbrella", "branch")).alias(
                "members"
            ),
            expr(sum_first_matching_role("amount", "umbrella", "branch"))
            .cast(AMOUNT)
            .alias("remittance"),
            expr(sum_first_matching_role("heads", "recruiter")).alias("recruited"),
            expr(sum_first_matching_role("amount", "recruiter"))
            .cast(AMOUNT)
            .alias("bonus"),
        )
    )


def with_row_total(df: DataFrame) -> DataFrame:
    """Add ``total``, remittance plus bonus. It is 0 if the remittance is null, even with a bonus."""
    return df.withColumn(
        "total", expr(f"CAST(coalesce(remittance + bonus, 0) AS {AMOUNT})")
    )


def drop_placeholder_rows(df: DataFrame) -> DataFrame:
    """Drop organisations whose name is null or a placeholder."""
    return df.filter(f"org_name NOT IN ('{UNKNOWN}', '{NO_UMBRELLA}')")


def with_grand_total(df: DataFrame, labels: Sequence[Mapping] = ({},)) -> DataFrame:
    """Add a grand total row that sums the amounts of each run, even if the run has no rows.

    Each row is aggregated under both its own key and the total's key, so the input is computed
    only once.
    """
    label_columns = list(labels[0])
    stacked_df = df.selectExpr(
        *label_columns,
        *MEASURE_COLUMNS,
        f"stack(2, tier, org_id, org_name, {TOTAL_TIER}, NULL, '{TOTAL}')"
        " AS (tier, org_id, org_name)",
    )
    empty_total = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{TOTAL_TIER} AS tier", f"'{TOTAL}' AS org_name"
    )
    sum_exprs = [
        (
            f"sum({measure}) FILTER (WHERE tier <> {TOTAL_TIER}) AS {measure}"
            if measure in COUNT_COLUMNS
            else f"CAST(sum({measure}) AS {AMOUNT}) AS {measure}"
        )
        for measure in MEASURE_COLUMNS
    ]
    return (
        stacked_df.unionByName(
            explode_variants(empty_total, labels), allowMissingColumns=True
        )
        .groupBy(*label_columns, "tier", "org_id", "org_name")
        .agg(*map(expr, sum_exprs))
    )


def _unknown_branch_rows(earnings: DataFrame, labels: Sequence[Mapping]) -> DataFrame:
    """Return one zero-amount row per run counting members without a branch, even if there are none."""
    label_columns = list(labels[0])
    zero_count_df = earnings.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS members"
    )
    return (
        earnings.filter(f"role = 'branch' AND org_id = {NO_ORGANISATION}")
        .unionByName(explode_variants(zero_count_df, labels), allowMissingColumns=True)
        .groupBy(*label_columns)
        .agg(expr("sum(members) AS members"))
        .selectExpr(
            "*",
            f"{BRANCH_TIER} AS tier",
            f"{NO_ORGANISATION} AS org_id",
            f"'{UNKNOWN}' AS org_name",
            *(f"0 AS {measure}" for measure in MEASURE_COLUMNS if measure != "members"),
        )
    )


def statement_from_earnings(
    earnings: DataFrame,
    partners: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
    labels: Sequence[Mapping] = ({},),
) -> DataFrame:
    """Build statement rows from the output of ``aggregate_earnings`` for the runs in ``labels``."""
    label_columns = list(labels[0])
    organisations = explode_variants(
        drop_placeholder_rows(get_active_organisations(partners, rules)), labels
    )
    statement_df = join_earnings(organisations, earnings, rules, label_columns)
    statement_df = with_grand_total(with_row_total(statement_df), labels)
    if rules.unknown_branch_row:
        statement_df = statement_df.unionByName(_unknown_branch_rows(earnings, labels))
    return statement_df


def statement_from_groups(
    groups: DataFrame,
    partners: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
    labels: Sequence[Mapping] = ({},),
) -> DataFrame:
    """Build statement rows from ledger groups, reading the groups once."""
    return statement_from_earnings(
        aggregate_earnings(groups, list(labels[0])), partners, rules, labels
    )


def statement_from_ledger(
    ledger: DataFrame,
    partners: DataFrame,
    counting_rules: CountingRules = DEFAULT_COUNTING_RULES,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Build statement rows from an existing ledger."""
    return statement_from_groups(as_groups(ledger, counting_rules), partners, rules)


def build_statements(
    snapshot: Snapshot,
    runs: Sequence[Run],
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Build statement rows for multiple runs in a single pass, with the label columns first."""
    lookup = PartnerLookup(snapshot.partners)
    groups = resolve_groups(count_by_links(snapshot, runs), lookup, runs)
    return statement_from_groups(
        groups, lookup.partners, rules, [run.labels for run in runs]
    )


def build_statement(
    snapshot: Snapshot,
    period: Period,
    counting_rules: CountingRules = DEFAULT_COUNTING_RULES,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Build statement rows for one period without building a member-level ledger."""
    return build_statements(snapshot, [Run(period, counting_rules)], rules)


def sort_statement(
    df: DataFrame, label_columns: Sequence[str] = (), collation: str | None = None
) -> DataFrame:
    """Sort the statement for output (branches, umbrellas, then the total) and drop ``tier``.

    Names are sorted by code point unless a language collation such as ``nl`` is given.
    """
    name_sort_key = collate("org_name", collation) if collation else "org_name"
    return df.orderBy(*label_columns, "tier", name_sort_key, "org_id").drop("tier")


def subtract_statements(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compute ``later`` minus ``earlier`` for each measure, treating null or missing values as 0.

    ``in_later`` and ``in_earlier`` flag which statements contain the organisation. Tier and name
    come from the later statement when the organisation appears in it.
    """
    signed_df = later.withColumn("sign", lit(1)).unionByName(
        earlier.withColumn("sign", lit(-1))
    )
    differences = [
        f"CAST(sum(sign * coalesce({measure}, 0)) AS {'bigint' if measure in COUNT_COLUMNS else AMOUNT})"
        f" AS {measure}"
        for measure in MEASURE_COLUMNS
    ]
    return signed_df.groupBy("org_id").agg(
        expr("max_by(tier, sign) AS tier"),
        expr("max_by(org_name, sign) AS org_name"),
        *map(expr, differences),
        expr("max(sign) = 1 AS in_later"),
        expr("min(sign) = -1 AS in_earlier"),
    )
