"""Tests for the counting rules against hand-calculated results."""

import pytest

from duesbook import CountingRules, Period, StatementRules, read_snapshot
from duesbook.operators import cohorts
from duesbook.operators.ledger import build_ledger
from duesbook.operators.statement import (
    MEASURE_COLUMNS,
    build_statement,
    sort_statement,
    statement_from_ledger,
)
from duesbook.rules import BonusMatch, NewMemberBasis
from tests import association
from tests.association import (
    DECEMBER_STATEMENT,
    SUSPENSE_ACCOUNT_ID,
    to_decimal,
    make_statement_totals,
)
from tests.tables import collect_by_key, rows_of, write_tables

APRIL = Period.of(2019, "APR")
DECEMBER = Period.of(2019, "DEC")


@pytest.fixture
def snapshot(spark, association_dir):
    return read_snapshot(spark, association_dir)


@pytest.fixture
def edited(spark, tmp_path):
    return lambda edits: read_snapshot(
        spark, write_tables(tmp_path, **association.tables(edits))
    )


def ids(members):
    return sorted(member_id for (member_id,) in rows_of(members, "member_id"))


def test_new_members_have_first_paid_line_starting_in_period(snapshot):
    assert ids(cohorts.new_members(snapshot, APRIL)) == [101, 102, 111, 112]
    assert ids(cohorts.new_members(snapshot, DECEMBER)) == [
        101,
        102,
        103,
        111,
        112,
        113,
    ]


def test_renewed_members_exclude_new_and_recent_candidates(snapshot):
    candidates = [101, 102, 103, 104, 105, 106, 109, 110, 111, 112, 116]
    assert ids(cohorts.renewal_candidates(snapshot, DECEMBER)) == candidates
    assert ids(cohorts.renewed_members(snapshot, DECEMBER)) == [104, 105, 109, 110, 116]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CountingRules(late_cancellations=True), [104, 105, 109, 110, 115, 116]),
        (CountingRules(accepted_reasons=()), [104, 109, 116]),
    ],
)
def test_renewed_members_respect_counting_rules(snapshot, rules, expected):
    assert ids(cohorts.renewed_members(snapshot, DECEMBER, rules)) == expected


def test_creation_basis_does_not_require_membership_line(edited):
    snapshot = edited({13: {"membership_start": DECEMBER.new_to}})
    members = cohorts.member_cohorts(
        snapshot, DECEMBER, CountingRules(new_by=NewMemberBasis.CREATION)
    )
    assert collect_by_key(members, "member_id", "cohort")[13] == "new"


def test_ledger_matches_expected_rows(snapshot):
    ledger = build_ledger(snapshot, DECEMBER)
    string_df = ledger.selectExpr(
        *(f"string({name}) AS {name}" for name in ledger.columns)
    )
    columns = ["cohort", "branch_id", "branch_rate", "recruiter_id", "bonus_rate"]
    columns += ["umbrella_id", "umbrella_name", "umbrella_rate"]
    assert collect_by_key(string_df, "member_id", *columns) == {
        "101": ("new", "10", "3.0", "0", "0.0", "70", "North", "2.5"),
        "102": ("new", "10", "3.0", "11", "10.0", "70", "North", "2.5"),
        "103": ("new", "10", "3.0", "12", "20.0", "70", "North", "2.5"),
        "104": ("renewal", "11", "2.3", "10", "20.0", "70", "North", "2.5"),
        "105": ("renewal", "10", "3.0", "0", "0.0", "70", "North", "2.5"),
        "109": ("renewal", "12", None, "0", "0.0", "0", "", "0.0"),
        "110": ("renewal", "14", "3.0", "0", "0.0", "71", "South", "0.7"),
        "111": ("new", "0", "0.0", "0", "0.0", "0", "unknown", "0.0"),
        "112": ("new", "10", "3.0", "80", "15.0", "70", "North", "2.5"),
        "113": ("new", "11", "2.3", "70", "5.0", "70", "North", "2.5"),
        "116": ("renewal", str(SUSPENSE_ACCOUNT_ID), "3.0", "0", "0.0", "0", "", "0.0"),
    }


def test_statement_from_counts_matches_statement_from_ledger(snapshot):
    assert (
        rows_of(sort_statement(build_statement(snapshot, DECEMBER)))
        == DECEMBER_STATEMENT
    )
    from_ledger = statement_from_ledger(
        build_ledger(snapshot, DECEMBER), snapshot.partners
    )
    assert rows_of(sort_statement(from_ledger)) == DECEMBER_STATEMENT


EDITS = {
    "a branch with recruits but no members is paid": (
        {102: {"recruiting_organisation_id": 13}},
        {13: (0, "0.0", 1, "20.0", "20.0")},
    ),
    "namesakes each get the bonus": (
        {13: {"name": "Birch"}},
        {13: (0, "0.0", 1, "10.0", "10.0"), 11: (1, "2.3", 1, "10.0", "12.3")},
    ),
    "a branch that is a parent shows its earnings as an umbrella": (
        {14: {"partner_up_id": 10}},
        {10: (1, "3.0", 0, "0.0", "3.0"), 71: (0, "0.0", 0, "0.0", "0.0")},
    ),
    "a nameless recruiter is no recruiter": (
        {80: {"name": None}},
        {10: (3, "9.0", 0, "0.0", "9.0")},
    ),
    "a branch that is a member earns for its own parent": (
        {111: {"organisation_type_id": 1, "partner_up_id": 71, "name": "Fir"}},
        {71: (2, "1.4", 0, "0.0", "1.4"), 111: (0, "0.0", 0, "0.0", "0.0")},
    ),
    "rates are rounded before they are summed": (
        {101: {"department_choice_id": 11}},
        {11: (2, "4.6", 1, "10.0", "14.6")},
    ),
}


@pytest.mark.parametrize(("edits", "expected"), EDITS.values(), ids=EDITS)
def test_statement_reflects_partner_edits(edited, edits, expected):
    statement = collect_by_key(
        build_statement(edited(edits), DECEMBER), "org_id", *MEASURE_COLUMNS
    )
    for org_id, row in expected.items():
        assert statement[org_id] == make_statement_totals(*row)


def test_bonus_match_by_id_ignores_organisation_with_same_name(edited):
    rules = StatementRules(bonus_match=BonusMatch.ID)
    statement = build_statement(edited({13: {"name": "Birch"}}), DECEMBER, rules=rules)
    bonuses = collect_by_key(statement, "org_id", "bonus")
    assert (bonuses[11], bonuses[13]) == (10, 0)


def test_dangling_parent_reference_keeps_id_without_name_or_rate(edited):
    ledger = build_ledger(edited({14: {"partner_up_id": 777}}), DECEMBER)
    umbrellas = collect_by_key(
        ledger, "member_id", "umbrella_id", "umbrella_name", "umbrella_rate"
    )
    assert umbrellas[110] == (777, "", 0)


def test_names_sort_within_tier_by_code_point_or_collation(edited):
    names = {10: "alder", 11: "Émile", 12: "Zinc", 13: "", 70: "South", 71: "North"}
    snapshot = edited({org_id: {"name": name} for org_id, name in names.items()})
    statement = build_statement(
        snapshot, DECEMBER, rules=StatementRules(unknown_branch_row=True)
    )
    assert [row[0] for row in rows_of(sort_statement(statement))] == [
        13,
        12,
        10,
        0,
        11,
        71,
        70,
        None,
    ]
    dutch_sorted = sort_statement(statement, collation="nl")
    assert [row[0] for row in rows_of(dutch_sorted)] == [
        13,
        10,
        11,
        0,
        12,
        71,
        70,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_out_of_range_rate_fails_run(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    tables = association.tables({10: {"remittance_exist_member": to_decimal("99.95")}})
    ledger = build_ledger(
        read_snapshot(session, write_tables(tmp_path, **tables)), DECEMBER
    )
    with pytest.raises(Exception, match="Rate out of range: 99.95 for member 1"):
        ledger.collect()


def test_unused_out_of_range_rate_is_ignored(edited):
    snapshot = edited({80: {"remittance_exist_member": to_decimal("250")}})
    assert len(build_ledger(snapshot, DECEMBER).collect()) == 11
