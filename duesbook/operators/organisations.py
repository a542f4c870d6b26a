"""Resolve each member's branch, recruiter and umbrella, and the rate each organisation earns.

People and organisations share the partner table. A foreign key is valid if its id exists in that
table, regardless of the referenced partner's type or status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from duesbook.functions.membership import is_person
from duesbook.functions.money import to_ledger_rate
from duesbook.operators.skew import (
    HotKeys,
    broadcast_lookup,
    is_broadcastable,
    shared,
    skew_join,
)
from duesbook.rules import BRANCH_TYPE, NO_ORGANISATION, UNKNOWN
from duesbook.sources.scratch import materialize

BRANCH_LINKS = ("department_choice_id", "department_id")
LINKS = (*BRANCH_LINKS, "recruiting_organisation_id", "own_parent_id")
ORGANISATION_COLUMNS = (
    "branch_id",
    "branch_name",
    "branch_rate",
    "recruiter_id",
    "recruiter_name",
    "bonus_rate",
    "umbrella_id",
    "umbrella_name",
    "umbrella_rate",
)

# Maps each ledger rate column to the column holding its unrounded value.
_STORED_RATES = {
    "branch_rate": "branch_remittance",
    "bonus_rate": "recruiter_bonus",
    "umbrella_rate": "umbrella_remittance",
}


class PartnerLookup:
    """Lookup table of the partners referenced by other partners.

    These are a small subset of the partner table: the organisations and a few people. Unless the
    table is already small, the subset is extracted and materialized once. Each lookup then
    broadcasts it if it fits, and otherwise salts the keys of large branches.

    Attributes:
        partners: the lookup rows. They include every organisation, so they can also be used to
            list organisations.
    """

    _FIELDS = {
        "id": "id",
        "name": "name",
        "parent_id": "partner_up_id",
        "remittance": "remittance_exist_member",
        "bonus": "remittance_new_member",
    }
    COLUMNS = (*_FIELDS.values(), "organisation_type_id", "active")

    def __init__(self, partners: DataFrame, narrowed: bool = False):
        """Set ``narrowed`` if ``partners`` is already a materialized table of only lookup rows."""
        self.partners, self._hot = partners, None
        if not (narrowed or is_broadcastable(partners)):
            targets = materialize(_link_targets(partners))
            # Few foreign keys reference non-organisations, so this join rarely needs a shuffle.
            non_org_ids = targets.filter("NOT via_organisation").selectExpr(
                "id", "true AS is_stray"
            )
            lookup_df = partners.join(shared(non_org_ids.distinct()), "id", "left")
            lookup_df = lookup_df.filter(~is_person() | col("is_stray"))
            self.partners = materialize(lookup_df.select(*self.COLUMNS))
            self._hot = HotKeys(targets, ["id"], weight="uses")

    def look_up(self, df: DataFrame, join_key: str, prefix: str) -> DataFrame:
        """Add ``<prefix>_id``, ``_name``, ``_parent_id``, ``_remittance`` and ``_bonus``.

        Values come from the partner referenced by ``join_key`` and are null if there is no match.
        """
        fields = [
            f"{source} AS {prefix}_{field}" for field, source in self._FIELDS.items()
        ]
        lookup_df = self.partners.selectExpr(f"id AS {join_key}", *fields)
        salt_columns = ["member_id"] if "member_id" in df.columns else df.columns
        return skew_join(
            df, lookup_df, [join_key], spread_by=salt_columns, hot=self._hot
        )


def _link_targets(partners: DataFrame) -> DataFrame:
    """Return each referenced ``id`` and its parent, with the reference count as ``uses``.

    Needs one scan and no join. ``via_organisation`` is false for a referenced person or dangling
    id, and for the parent of such a person. The households of all other people are excluded because
    they are never looked up.
    """
    references = partners.withColumn("is_organisation", ~is_person()).selectExpr(
        """stack(5,
            department_id,                            1, false, NULL,
            department_choice_id,                     1, false, NULL,
            recruiting_organisation_id,               1, false, NULL,
            if(is_organisation, partner_up_id, NULL), 1, false, NULL,
            if(is_organisation OR partner_up_id IS NOT NULL, id, NULL),
                                                      0, is_organisation, partner_up_id
        ) AS (id, uses, is_organisation, parent_id)"""
    )
    return (
        references.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("sum(uses) AS uses"),
            expr("bool_or(is_organisation) AS via_organisation"),
            expr("max(parent_id) AS parent_id"),
        )
        .filter("uses > 0")
        .selectExpr("explode(array(id, parent_id)) AS id", "uses", "via_organisation")
    )


def _with_rates(df: DataFrame, *rates: str) -> DataFrame:
    id_column = "member_id" if "member_id" in df.columns else None
    return df.withColumns(
        {rate: to_ledger_rate(_STORED_RATES[rate], id_column) for rate in rates}
    )


def with_own_parent(partners: DataFrame) -> DataFrame:
    """Add ``own_parent_id``: the partner's parent id if the partner is a branch, otherwise null."""
    own_parent = expr(
        f"CASE WHEN organisation_type_id = {BRANCH_TYPE} THEN partner_up_id END"
    )
    return partners.withColumn("own_parent_id", own_parent)


def resolve_branch(members: DataFrame, directory: PartnerLookup) -> DataFrame:
    """Add the member's chosen branch, falling back to the default branch and then to no branch.

    Id and name fall back independently, and a dangling chosen id is treated as missing.
    ``branch_rate`` is null for a branch without a rate, and 0 for a member without a branch.
    """
    joined_df = directory.look_up(members, "department_choice_id", "chosen")
    joined_df = directory.look_up(joined_df, "department_id", "default")
    branches = joined_df.selectExpr(
        "*",
        f"coalesce(chosen_id, default_id, {NO_ORGANISATION}) AS branch_id",
        f"coalesce(chosen_name, default_name, '{UNKNOWN}') AS branch_name",
        "nvl2(chosen_id, chosen_parent_id, default_parent_id) AS branch_parent_id",
        "nvl2(chosen_id, chosen_remittance, nvl2(default_id, default_remittance, 0))"
        " AS branch_remittance",
    )
    return _with_rates(branches, "branch_rate")


def resolve_recruiter(members: DataFrame, directory: PartnerLookup) -> DataFrame:
    """Add the recruiter and its ``bonus_rate``, whether or not the member is new."""
    recruiters = directory.look_up(
        members, "recruiting_organisation_id", "recruiting"
    ).selectExpr(
        "*",
        f"coalesce(recruiting_id, {NO_ORGANISATION}) AS recruiter_id",
        f"coalesce(recruiting_name, '{UNKNOWN}') AS recruiter_name",
        "coalesce(recruiting_bonus, 0) AS recruiter_bonus",
    )
    return _with_rates(recruiters, "bonus_rate")


def resolve_umbrella(members: DataFrame, directory: PartnerLookup) -> DataFrame:
    """Add the umbrella: the branch's parent, or the member's own parent if there is no branch.

    A branch's dangling parent id is kept, with an empty name. A member's own parent is used only
    if it exists in the lookup.
    """
    has_branch = f"branch_id <> {NO_ORGANISATION}"
    key_expr = f"if({has_branch}, branch_parent_id, own_parent_id) AS up_link"
    umbrellas = directory.look_up(
        members.selectExpr("*", key_expr), "up_link", "upper"
    ).selectExpr(
        "*",
        f"coalesce(if({has_branch}, up_link, upper_id), {NO_ORGANISATION}) AS umbrella_id",
        f"coalesce(upper_name, if({has_branch}, '', '{UNKNOWN}')) AS umbrella_name",
        "coalesce(upper_remittance, 0) AS umbrella_remittance",
    )
    return _with_rates(umbrellas, "umbrella_rate")


def resolve_organisations(df: DataFrame, directory: PartnerLookup) -> DataFrame:
    """Add ``ORGANISATION_COLUMNS`` from the foreign keys in ``LINKS``, using four lookup joins."""
    for resolve in (resolve_branch, resolve_umbrella, resolve_recruiter):
        df = resolve(df, directory)
    return df


def resolve_members(
    members: DataFrame, partners: DataFrame, directory: PartnerLookup
) -> DataFrame:
    """Add ``ORGANISATION_COLUMNS`` to member-level rows. Every member must be in ``partners``.

    If the lookup table cannot be broadcast, four joins would shuffle the members four times. In
    that case, the much smaller set of distinct foreign key combinations is resolved instead and
    joined back in a single shuffle.
    """
    members = with_own_parent(members)
    if is_broadcastable(directory.partners):
        return resolve_organisations(members, directory)
    join_key = struct(*LINKS).alias("links")
    key_counts = with_own_parent(partners).groupBy(*LINKS).agg(expr("count(*) AS uses"))
    columns = [_STORED_RATES.get(name, name) for name in ORGANISATION_COLUMNS]
    lookup_df = resolve_organisations(key_counts, directory).select(
        join_key, "uses", *columns
    )
    lookup_df = materialize(lookup_df)
    hot_keys = HotKeys(lookup_df, ["links"], weight="uses")
    keyed_df = members.select("*", join_key)
    joined_df = skew_join(
        keyed_df, lookup_df, ["links"], "inner", spread_by=["member_id"], hot=hot_keys
    )
    return _with_rates(joined_df, *_STORED_RATES)


def sum_by_branch(
    members: DataFrame,
    directory: PartnerLookup,
    keys: Sequence[str],
    /,
    **measures: Column,
) -> DataFrame:
    """Sum ``measures`` by ``branch_id`` and ``keys``.

    Members are pre-aggregated by their two branch foreign keys, so only those pairs are looked up.
    """
    partial_sums = members.groupBy(*BRANCH_LINKS, *keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    totals = [F.sum(name).alias(name) for name in measures]
    return (
        resolve_branch(partial_sums, directory).groupBy("branch_id", *keys).agg(*totals)
    )


def override_rates(
    partners: DataFrame, overrides: DataFrame, flat_bonus: float | None = None
) -> DataFrame:
    """Apply ``flat_bonus`` to every partner, if set, then apply the non-null rate overrides."""
    if flat_bonus is not None:
        bonus = lit(flat_bonus).cast(partners.schema["remittance_new_member"].dataType)
        partners = partners.withColumn("remittance_new_member", bonus)
    rates = ("remittance_exist_member", "remittance_new_member")
    lookup_df = overrides.selectExpr(
        "org_id AS id", *(f"{rate} AS special_{rate}" for rate in rates)
    )
    return (
        partners.join(broadcast_lookup(lookup_df), "id", "left")
        .withColumns({rate: coalesce(f"special_{rate}", rate) for rate in rates})
        .drop(*(f"special_{rate}" for rate in rates))
    )
