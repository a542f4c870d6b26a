"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from duesbook import Period, Run, read_snapshot
from duesbook.models.lapse import build_member_features
from duesbook.operators.ledger import ledger_groups
from duesbook.operators.statement import build_statement
from duesbook.plans import audits, members, quality, retention, variants


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_scan_nodes(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def test_multiple_runs_share_one_membership_lines_scan(spark, small_dir, plan_of):
    runs = [Run.for_period(Period.of(year)) for year in range(2010, 2020)]
    groups = ledger_groups(read_snapshot(spark, small_dir), runs)
    (scan,) = find_scan_nodes(plan_of(groups), "membership_lines")
    assert "EqualTo(state,paid)" in scan
    assert "LessThanOrEqual(date_from,2019-12-31)" in scan
    assert "member_price" not in scan and "create_date" not in scan


def test_statement_and_lapse_features_each_scan_lines_once(spark, small_dir, plan_of):
    snapshot = read_snapshot(spark, small_dir)
    for df in (
        build_statement(snapshot, Period.of(2019)),
        build_member_features(snapshot, 2018),
    ):
        assert len(find_scan_nodes(plan_of(df), "membership_lines")) == 1


def test_period_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    (scan,) = find_scan_nodes(
        plan_of(members.renewal_candidates(spark, small_dir)), "membership_lines"
    )
    assert "LessThanOrEqual(date_from,2019-08-31)" in scan
    assert "GreaterThan(date_to,2019-01-01)" in scan
    (scan,) = find_scan_nodes(
        plan_of(variants.period_overrides(spark, small_dir)), "membership_lines"
    )
    assert "LessThanOrEqual(date_from,2017-11-03)" in scan


def test_large_ledger_uses_one_salted_join_for_organisations(
    spark_without_broadcasts, small_dir, plan_of
):
    plan = plan_of(members.ledger_preview(spark_without_broadcasts, small_dir))
    (scan,) = find_scan_nodes(plan, "partners")
    assert "notes" not in scan and "email" not in scan
    broadcasts = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)
    assert broadcasts == ["product_id"]
    shuffles = re.findall(
        r"hashpartitioning\(([a-z_, ]+), \d", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffles == ["member_id", "member_id", "links, _lane", "links, _lane"]


@pytest.mark.parametrize(
    "job",
    [
        members.ledger_preview,
        variants.umbrella_rate_by_tariff,
        audits.audit_sample,
        quality.overlapping_paid_lines,
        quality.repeat_recruit_bonuses,
        retention.monthly_branch_headcount,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoop|SinglePartition", plan)
