"""Test audits and reports against hand-calculated results."""

from datetime import date, datetime

import pytest

from duesbook.operators.organisations import ORGANISATION_COLUMNS
from duesbook.plans import audits, explain, members, reports
from tests import association
from tests.association import SUSPENSE_ACCOUNT_ID, to_decimal
from tests.tables import collect_by_key, rows_of, write_tables


@pytest.fixture
def edited(tmp_path):
    return lambda edits: write_tables(tmp_path, **association.tables(edits))


def test_audit_view_shows_member_source_fields(spark, edited):
    data_dir = edited(
        {101: {"create_date": datetime(2016, 3, 4, 23), "membership_state": "old"}}
    )
    audit_df = audits.member_audit_view(spark, data_dir)
    actual = collect_by_key(
        audit_df, "member_id", "created_or_start", "membership_state", "partner_active"
    )
    assert len(actual) == 11
    assert actual[101] == (date(2016, 3, 4), "old", True)
    assert actual[105] == (date(2018, 6, 30), None, False)


def test_cancellation_date_requires_cancelled_line(spark, association_dir):
    result_df = members.cancellation_date(spark, association_dir)
    assert result_df.count() == 25 and rows_of(result_df.dropna()) == [
        (115, date(2020, 1, 15))
    ]


def test_only_empty_recruiter_name_counts_as_missing(spark, edited):
    data_dir = edited({11: {"name": ""}, 12: {"name": " "}, 80: {"name": None}})
    result_df = audits.bonus_without_recruiter(spark, data_dir)
    assert rows_of(result_df, "member_id", "bonus_rate") == [(102, to_decimal("10.0"))]


def test_drilldown_includes_renewals_that_earn_no_bonus(spark, association_dir):
    result_df = audits.recruiter_drilldown(spark, association_dir, name="Alder")
    assert rows_of(result_df, "member_id", "cohort") == [(104, "renewal")]
    assert audits.recruiter_drilldown(spark, association_dir, name="alder").isEmpty()


def test_trace_lists_pipeline_stages_reached_by_each_member(spark, association_dir):
    trace_df = audits.member_trace(
        spark, association_dir, member_ids=[102, 106, 107, 999]
    )
    stages = {102: "candidate ledger line new partner", 106: "candidate line partner"}
    expected = [
        (member_id, stage)
        for member_id, names in stages.items()
        for stage in names.split()
    ]
    actual = sorted(rows_of(trace_df, "member_id", "stage"))
    assert actual == [*expected, (107, "line"), (107, "partner")]


def test_headcount_includes_only_listed_branches(spark, association_dir):
    assert rows_of(audits.branch_headcount(spark, association_dir)) == [(4,)]


def test_defaulted_fields_match_ledger_defaults(spark, edited):
    data_dir = edited({105: {"recruiting_organisation_id": 556}})
    defaults_df = explain.defaulted_fields(spark, data_dir)
    expected = rows_of(members.member_organisations(spark, data_dir))
    assert sorted(rows_of(defaults_df, "member_id", *ORGANISATION_COLUMNS)) == sorted(
        expected
    )
    foreign_keys = (
        "department_choice_id",
        "branch_id",
        "recruiting_organisation_id",
        "recruiter_id",
    )
    assert collect_by_key(defaults_df, "member_id", *foreign_keys)[105] == (
        555,
        10,
        556,
        0,
    )


def test_rollup_traverses_person_nodes_and_counts_cycles_once(spark, edited):
    data_dir = edited({70: {"partner_up_id": 107}, 107: {"partner_up_id": 10}})
    rollup_df = reports.hierarchy_rollup(spark, data_dir)
    assert collect_by_key(
        rollup_df, "org_id", "members", "direct_members", "branch_remittance"
    ) == {
        10: (7, 5, to_decimal("8.3")),
        11: (2, 2, to_decimal("2.3")),
        12: (1, 1, 0),
        14: (1, 1, 3),
        70: (7, 0, to_decimal("8.3")),
        71: (1, 0, 3),
        107: (7, 0, to_decimal("8.3")),
        SUSPENSE_ACCOUNT_ID: (1, 1, 3),
    }


def test_flows_report_moves_from_default_to_chosen_branch(spark, association_dir):
    flows = rows_of(reports.branch_choice_flows(spark, association_dir))
    assert flows == [(10, 11, 1, 1, to_decimal("3.0"), to_decimal("2.3"))]
