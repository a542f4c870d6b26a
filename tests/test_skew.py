"""Tests that salted joins and skew-aware windows preserve results and distribute hot keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from duesbook.operators.skew import HotKeys, broadcast_lookup, skew_join
from duesbook.operators.timeline import (
    apply_window_scans,
    lead_scan,
    forward_fill,
    lag_scan,
    running_sum,
)
from tests.tables import collect_by_key, rows_of


@pytest.fixture
def session(spark_without_broadcasts):
    return spark_without_broadcasts


@pytest.fixture
def facts(session):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return session.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def lookup(session):
    return session.range(450).selectExpr("nullif(id % 400, 1) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted = skew_join(facts, lookup, ["key"], how, spread_by=["id"])
    assert Counter(rows_of(salted)) == Counter(
        rows_of(facts.join(lookup, ["key"], how))
    )


def test_hot_and_null_keys_are_distributed_across_partitions(session, facts, lookup):
    joined = skew_join(facts, lookup.filter("value < 400"), ["key"], spread_by=["id"])
    session.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key_partition_counts = Counter(rows_of(joined, "key", spark_partition_id()))
    finally:
        session.conf.unset("spark.sql.adaptive.enabled")
    assert max(key_partition_counts.values()) < 2000 / 3


def test_only_hot_keys_are_salted_and_salt_count_scales_with_frequency(session):
    assert not HotKeys(session.range(6000).selectExpr("id % 10 AS key"), ["key"])
    skewed = session.range(1000).selectExpr(
        "if(id < 600, -1, if(id < 800, -2, id)) AS key"
    )
    salt_counts = dict(rows_of(skewed, "key", HotKeys(skewed, ["key"]).lanes(["key"])))
    assert (salt_counts.pop(-1), salt_counts.pop(-2), set(salt_counts.values())) == (
        32,
        8,
        {1},
    )


def test_lookup_is_broadcast_only_within_row_limit(facts, lookup, monkeypatch, capsys):
    for limit, expected in [(450, "BroadcastHashJoin"), (449, "SortMergeJoin")]:
        monkeypatch.setattr("duesbook.operators.skew.MAX_CODES", limit)
        facts.join(broadcast_lookup(lookup), "key").explain()
        assert expected in capsys.readouterr().out


def test_skew_join_rejects_full_join_and_mismatched_key_types(facts, lookup):
    with pytest.raises(ValueError):
        skew_join(facts, lookup, ["key"], "full", spread_by=["id"])
    with pytest.raises(TypeError):
        skew_join(
            facts, lookup.selectExpr("int(key) AS key"), ["key"], spread_by=["id"]
        )


@pytest.mark.parametrize("size", [1, 40, 1500])
def test_window_scans_match_sequential_reference(session, size):
    events = session.range(size).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 200) AS key",
        "pmod(hash(id), 5) AS amount",
        "if(pmod(hash(id), 60) = 0, id, NULL) AS rare",
    )
    scans = {
        "before": lag_scan("amount"),
        "after": lead_scan("amount"),
        "so_far": running_sum("amount"),
        "latest": forward_fill("rare"),
    }
    expected, rows = {}, events.collect()
    for key in {row.key for row in rows}:
        key_rows = [row for row in rows if row.key == key]
        amounts = [None, *(row.amount for row in key_rows), None]
        total, latest = 0, None
        for index, row in enumerate(key_rows):
            total = total + row.amount
            latest = latest if row.rare is None else row.rare
            expected[row.id] = (amounts[index], amounts[index + 2], total, latest)
    assert (
        collect_by_key(apply_window_scans(events, "key", ["id"], **scans), "id", *scans)
        == expected
    )
