"""Entity resolution and fuzzy name matching without all-pairs comparison within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr

from duesbook.functions.membership import is_person
from duesbook.functions.text import (
    normalize_nfc,
    normalize_email,
    normalize_text,
    normalize_zip,
)
from duesbook.operators.graph import connected_components
from duesbook.operators.skew import HotKeys, shared, skew_join, hash_repartition
from duesbook.sources.scratch import materialize

MATCHED_COLUMNS = ("name", "zip", "email")


def normalize_persons(
    partners: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Return persons with ``name``, ``zip`` and ``email`` normalized, or null where unusable."""
    return partners.filter(is_person()).select(
        col("id").alias("member_id"),
        normalize_text("name").alias("name"),
        normalize_zip("zip").alias("zip"),
        normalize_email("email").alias("email"),
        *extra_columns,
    )


def _build_match_keys(persons: DataFrame) -> DataFrame:
    """Return one row per person and match ``key``, with an inclusion-exclusion ``sign``.

    Email is one key, and name plus postcode is another. Their combination is a third key with sign
    -1, so two persons who match on both are counted only once.
    """
    passthrough_columns = [
        name for name in persons.columns if name not in MATCHED_COLUMNS
    ]
    # Keys cannot collide: normalized postcodes have no spaces and normalized text no double spaces.
    return persons.selectExpr(
        *passthrough_columns,
        """stack(3,
            concat('email ', email),                     1,
            concat('address ', zip, ' ', name),          1,
            concat('both ', zip, ' ', name, '  ', email), -1
        ) AS (key, sign)""",
    ).filter("key IS NOT NULL")


def cluster_persons(persons: DataFrame) -> DataFrame:
    """Cluster normalized persons who match directly or transitively, excluding singletons."""
    keyed = _build_match_keys(materialize(persons)).filter("sign = 1")
    # Linking all n persons with the same key to their minimum id needs only n - 1 edges.
    roots = shared(
        keyed.groupBy("key")
        .agg(expr("min(member_id) AS b"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    hot_keys = HotKeys(roots, ["key"], weight="holders")
    edges = skew_join(
        keyed, roots, ["key"], "inner", spread_by=["member_id"], hot=hot_keys
    )
    members = connected_components(edges.selectExpr("member_id AS a", "b")).selectExpr(
        "node AS member_id", "component AS cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg(expr("count(*) AS cluster_size"))
    return skew_join(
        members, sizes, ["cluster_id"], "inner", spread_by=["member_id"]
    ).select("member_id", "cluster_id", "cluster_size")


def find_earlier_matches(persons: DataFrame, former_members: DataFrame) -> DataFrame:
    """Return the normalized persons who directly match a former member.

    ``former_members`` must have a ``first_paid`` column. Adds the number of distinct ``matches``,
    plus ``earlier_id`` and ``earlier_first_paid`` of the match who paid first. Former members are
    aggregated per key before the join, so no pairs are generated.
    """
    key_stats = (
        _build_match_keys(former_members)
        .groupBy("key")
        .agg(
            expr("count(*) AS holders"),
            expr("min(struct(first_paid, member_id)) AS earliest"),
        )
    )
    keyed = _build_match_keys(shared(persons))
    group_columns = keyed.drop("key", "sign").columns
    return (
        skew_join(keyed, key_stats, ["key"], "inner", spread_by=["member_id"])
        .groupBy(*group_columns)
        .agg(expr("sum(sign * holders) AS matches"), expr("min(earliest) AS earliest"))
        .selectExpr(
            *group_columns,
            "matches",
            "earliest.member_id AS earlier_id",
            "earliest.first_paid AS earlier_first_paid",
        )
    )


def find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Find name pairs at edit distance 1 within a postcode, as ``zip``, ``name``, ``other_name``.

    Uses symmetric deletion on distinct (``zip``, ``name``) rows: two such names become equal after
    deleting at most one character from each. Only each variant's hash and ``spelling`` id are
    shuffled, and Levenshtein distance is computed only for candidate pairs. The number of spellings
    per variant is bounded by its length times the alphabet size, however large the postcode.
    """
    variant_expr = "zip, left(name, dropped - 1) || substr(name, dropped + 1)"
    candidate_pairs = (
        hash_repartition(spellings, "spelling")
        .selectExpr("*", "explode(sequence(0, length(name))) AS dropped")
        # Deleting any character in a run of identical characters gives the same variant.
        .filter(
            "dropped = 0 OR substr(name, dropped, 1) <> substr(name, dropped + 1, 1)"
        )
        .groupBy(expr(f"xxhash64({variant_expr}) AS signature"))
        .agg(collect_list("spelling").alias("sharers"))
        .filter("size(sharers) > 1")
        .selectExpr("sharers", "explode(sharers) AS spelling")
        .selectExpr("spelling", "explode(sharers) AS other")
        .filter("spelling < other")
    )
    return (
        candidate_pairs.join(spellings, "spelling")
        .join(
            spellings.selectExpr("spelling AS other", "zip", "name other_name"),
            ["other", "zip"],
        )
        .filter("levenshtein(name, other_name, 1) = 1")
        .select("zip", "name", "other_name")
        .distinct()
    )


def find_similar_pairs(persons: DataFrame) -> DataFrame:
    """Find all pairs of normalized persons in a postcode whose names are within edit distance 1.

    Distinct spellings are matched first, and only those matches are expanded into person pairs.
    Pairs for very frequent spellings are distributed across many tasks.
    """
    valid_persons = materialize(persons.select("member_id", "zip", "name")).dropna()
    spellings = materialize(
        valid_persons.groupBy("zip", "name").agg(
            expr("min(member_id) AS spelling"), expr("count(*) AS holders")
        )
    )
    exact_matches = spellings.filter("holders > 1").selectExpr(
        "zip", "name", "name AS other_name"
    )
    matches = shared(find_similar_spellings(spellings).unionByName(exact_matches))

    hot_keys = HotKeys(spellings, ["zip", "name"], weight="holders")
    left = skew_join(
        valid_persons,
        matches,
        ["zip", "name"],
        "inner",
        spread_by=["member_id"],
        hot=hot_keys,
    )
    # The next join can fan out heavily, so repartition even if the right side is broadcast.
    left = hash_repartition(shared(left), "member_id")
    right = valid_persons.selectExpr(
        "member_id AS other_id", "zip", "name AS other_name"
    )
    return (
        skew_join(left, right, ["zip", "other_name"], "inner", spread_by=["member_id"])
        .filter("name <> other_name OR member_id < other_id")
        .selectExpr(
            "least(member_id, other_id) AS id_a",
            "greatest(member_id, other_id) AS id_b",
            "int(name <> other_name) AS distance",
        )
    )


def namesakes(organisations: DataFrame) -> DataFrame:
    """Return the organisations (``org_id``, ``org_name``) with a duplicate normalized name."""
    normalized = organisations.withColumn(
        "folded", normalize_text(normalize_nfc("org_name"))
    )
    valid_orgs = materialize(normalized).filter("folded IS NOT NULL")
    spellings = valid_orgs.groupBy("folded", "org_name").agg(
        expr("min(org_id) AS least_id"), expr("count(*) AS holders")
    )
    groups = (
        spellings.groupBy("folded")
        .agg(expr("min(least_id) AS group_id"), expr("sum(holders) AS group_size"))
        .filter("group_size > 1")
    )
    grouped_spellings = skew_join(
        spellings, groups, ["folded"], "inner", spread_by=["org_name"]
    )
    return skew_join(
        valid_orgs,
        grouped_spellings,
        ["folded", "org_name"],
        "inner",
        spread_by=["org_id"],
    ).selectExpr(
        "org_id", "org_name", "group_id", "group_size", "holders - 1 AS exact_namesakes"
    )
