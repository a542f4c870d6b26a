"""Test legacy and experimental rules, cutoffs and scenarios against hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from duesbook import Period
from duesbook.operators.statement import MEASURE_COLUMNS
from duesbook.plans import books, members, payouts, scenarios, variants
from duesbook.sources.store import ResultStore
from tests import association
from tests.association import (
    DECEMBER_STATEMENT,
    SUSPENSE_ACCOUNT_ID,
    to_decimal,
    make_statement_totals,
    line,
)
from tests.tables import collect_by_key, rows_of, write_tables

day = date.fromisoformat


@pytest.fixture
def data_with(tmp_path):
    """Return a writer for the association dataset that takes partner and table overrides."""

    def write_dataset(partner_overrides=None, **tables):
        return write_tables(
            tmp_path / "data", **(association.tables(partner_overrides) | tables)
        )

    return write_dataset


def ids(df, condition="true", column="member_id"):
    return sorted(value for [value] in rows_of(df.filter(condition), column))


def test_renewal_window_boundaries(spark, data_with):
    date_ranges = {
        101: ("2018-08-31", "2019-01-02"),
        102: ("2018-09-01", "2019-01-01"),
        103: ("2019-04-30", "2019-12-31"),
        104: ("2019-05-01", "2019-12-31"),
        105: ("2019-08-31", "2019-12-31"),
        106: ("2019-09-01", "2019-12-31"),
        107: ("2019-06-01", "2019-12-31"),
        109: ("2019-11-30", "2018-01-01"),
        110: ("2019-12-01", "2019-12-31"),
    }
    lines = [
        line(member, member, *dates, membership_id=205)
        for member, dates in date_ranges.items()
    ]
    data_dir = data_with(
        membership_lines=lines, products=[{"id": 205, "membership_product": True}]
    )
    candidates_df = variants.renewals_by_period_window(spark, data_dir)
    assert ids(candidates_df, "period = 'APR'") == [101, 103, 104, 105]
    assert ids(candidates_df, "period = 'DEC'") == [104, 105, 106, 109]
    assert ids(variants.renewals_by_first_line_cutoff(spark, data_dir)) == [104, 105]
    product_lines_df = variants.lines_by_product_list(spark, data_dir)
    assert ids(product_lines_df, "period = 'DEC'", "line_id") == [
        104,
        105,
        106,
        107,
        109,
    ]


def test_cancellation_is_late_only_after_year_end(spark, data_with):
    lines = [
        line(
            member,
            member,
            "2019-01-01",
            "2019-12-31",
            state="canceled",
            date_cancel=cancel_date,
        )
        for member, cancel_date in {
            104: day("2019-12-31"),
            109: day("2020-01-01"),
            114: None,
        }.items()
    ]
    renewals_df = variants.renewals_with_late_cancellations(
        spark, data_with(membership_lines=lines)
    )
    assert rows_of(renewals_df) == [(109, True)]


def test_missing_recruiter_falls_back_to_default_branch_not_chosen_branch(
    spark, data_with
):
    result_df = variants.recruiter_fallback(
        spark, data_with({101: {"department_choice_id": 11}})
    )
    names = {
        101: "Alder",
        102: "Birch",
        103: "Cedar",
        111: "unknown",
        112: "Agency",
        113: "North",
    }
    assert sorted(rows_of(result_df)) == [
        (*pair, to_decimal("3.0")) for pair in names.items()
    ]


def test_excluded_or_null_postcode_falls_through_to_next_rule(spark, data_with):
    mapping = [
        {
            "priority": 1,
            "branch_id": 10,
            "excluded_postcode": "1000",
            "umbrella_name": "North",
        },
        {"priority": 2, "branch_id": 10, "umbrella_name": "South"},
        {"priority": 1, "branch_id": 11, "umbrella_name": "north"},
    ]
    tariff = [
        {"umbrella_name": "North", "umbrella_id": 70, "rate": to_decimal("5.0")},
        {"umbrella_name": "South", "umbrella_id": 71, "rate": to_decimal("0.7")},
    ]
    postcodes = {101: {"zip": "1000"}, 102: {"zip": "1000 "}}
    data_dir = data_with(postcodes, umbrella_mapping=mapping, umbrella_tariff=tariff)
    rates_df = variants.umbrella_rate_by_tariff(spark, data_dir)
    actual = collect_by_key(
        rates_df, "member_id", "umbrella_name", "umbrella_id", "umbrella_rate"
    )
    assert actual[101] == actual[103] == ("South", 71, to_decimal("0.7"))
    assert actual[102] == ("North", 70, to_decimal("5.0"))
    assert (actual[104], actual[109]) == (("north", None, 0), ("no umbrella", None, 0))
    counts = collect_by_key(
        variants.umbrella_id_by_name(spark, data_dir), "umbrella_name", "members"
    )
    assert counts == {"North": 1, "South": 4, "north": 2, "no umbrella": 4}


def test_renewal_only_totals(spark, association_dir):
    assert sorted(rows_of(variants.renewal_only_totals(spark, association_dir))) == [
        ("branch", 10, 1, to_decimal("3.0")),
        ("branch", 11, 1, to_decimal("2.3")),
        ("branch", 12, 1, None),
        ("branch", 14, 1, to_decimal("3.0")),
        ("branch", SUSPENSE_ACCOUNT_ID, 1, to_decimal("3.0")),
        ("umbrella", 0, 2, to_decimal("0.0")),
        ("umbrella", 70, 2, to_decimal("5.0")),
        ("umbrella", 71, 1, to_decimal("0.7")),
    ]


def test_statement_by_tier_limits_rows_or_bonus_to_one_tier(spark, association_dir):
    rows = rows_of(variants.statement_by_tier(spark, association_dir))
    assert [
        row[1:] for row in rows if row[0] == "umbrellas_only"
    ] == DECEMBER_STATEMENT[4:6]
    assert [row[1:] for row in rows if row[0] == "branch_bonus_only"] == [
        *DECEMBER_STATEMENT[:4],
        (70, "North", *make_statement_totals(3, "7.5", 0, "0.0", "7.5")),
        DECEMBER_STATEMENT[5],
        (None, "TOTAL", *make_statement_totals(None, "16.5", None, "30.0", "26.5")),
    ]


def test_rate_overrides_apply_after_flat_bonus_and_july_joiners_count_as_renewals(
    spark, data_with
):
    overrides = [
        {"org_id": 12, "remittance_exist_member": to_decimal("1.05")},
        {"org_id": 70, "remittance_new_member": to_decimal("8.00")},
    ]
    statement_df = variants.statement_with_overrides(
        spark, data_with(rate_overrides=overrides)
    )
    actual = collect_by_key(statement_df, "org_id", *MEASURE_COLUMNS)
    assert actual[10] == make_statement_totals(3, "9.0", 0, "0.0", "9.0")
    assert actual[12] == make_statement_totals(1, "1.1", 1, "3.0", "4.1")
    assert actual[70] == make_statement_totals(4, "10.0", 1, "8.0", "18.0")


@pytest.fixture
def books_dir(data_with):
    """Member 101 is reconciled on time, 102 a day late, 104 never; 105 predates accounting data."""
    created = {"create_date": datetime(2017, 11, 1)}
    lines = [
        line(1, 101, "2019-02-01", "2019-12-31", **created),
        line(2, 102, "2019-02-01", "2019-12-31", **created),
        line(3, 104, "2018-01-01", "2019-12-31", **created),
        line(
            4,
            105,
            "2018-01-01",
            "2019-12-31",
            create_date=datetime(2017, 10, 31, 23, 59),
        ),
    ]
    move_lines = [
        {"id": 1, "line_id": 1, "last_rec_date": day("2019-04-30")},
        {"id": 2, "line_id": 2, "last_rec_date": day("2019-05-01")},
        {"id": 3, "line_id": 3},
    ]
    pay_dates = {101: "2019-05-01", 102: "2019-04-30", 104: "2018-01-01"}
    overrides = {
        member: {"membership_pay_date": day(date_str)}
        for member, date_str in pay_dates.items()
    }
    return data_with(overrides, membership_lines=lines, move_lines=move_lines)


def test_cutoff_requires_payment_or_reconciliation_by_cutoff_date(spark, books_dir):
    assert ids(members.payment_cutoff(spark, books_dir)) == [102, 104]
    reconciled_df = books.reconciliation_cutoff(spark, books_dir)
    assert collect_by_key(reconciled_df, "member_id", "rec_date", "reconciled") == {
        101: (day("2019-04-30"), True),
        105: (day("2018-01-01"), False),
    }


def test_statement_reports_withheld_amounts_per_cutoff_basis(spark, books_dir):
    all_rows = rows_of(books.statement_after_cutoff(spark, books_dir))
    actual = {row[:2]: tuple(map(str, row[-3:])) for row in all_rows}
    assert actual["payment", 10] == ("0.0", "6.0", "6.0")
    assert actual["payment", None] == ("14.8", "25.8", "11.0")
    assert actual["reconciliation", 11] == ("0.0", "12.3", "12.3")
    assert actual["reconciliation", None] == ("11.0", "25.8", "14.8")
    assert (
        rows_of(books.statement_after_cutoff(spark, books_dir, basis="payment"))
        == all_rows[:7]
    )
    with pytest.raises(ValueError, match="Unknown basis"):
        books.statement_after_cutoff(spark, books_dir, basis="invoice")


def test_scenarios_are_stored_by_name_separately_from_payout_runs(
    spark, association_dir, tmp_path
):
    def run_scenario(name, **options):
        result_df = scenarios.scenario_run(
            spark, association_dir, name, store_dir=store_dir, **options
        )
        return collect_by_key(result_df, "org_id", *MEASURE_COLUMNS)

    store_dir = str(tmp_path)
    assert run_scenario("trial") == {row[0]: row[2:] for row in DECEMBER_STATEMENT}
    # From July 2018 to June 2019 members 101 and 106 are new in Alder, and 114 and 115 renew.
    assert run_scenario("july", first_day=day("2018-07-01"))[
        10
    ] == make_statement_totals(4, "12.0", 0, "0.0", "12.0")
    # The later cutoff includes member 114, and the late cancellation rule includes member 115.
    rules = ["late_cancellations", "unknown_branch_row"]
    trial = run_scenario("trial", bounds=["renewal_cutoff=2019-09-01"], rules=rules)
    assert (trial[10][0], trial[0][0]) == (4, 1)

    store = ResultStore(spark, store_dir)
    runs = [scenarios.Scenario(name, Period.of(2019)).run for name in ("july", "trial")]
    july, trial = sorted(store.read_runs(scenarios.SCENARIO_SETTINGS, runs).collect())
    assert (july.year_end, july.renewal_cutoff) == (
        day("2019-06-30"),
        day("2019-02-28"),
    )
    assert json.loads(trial.rules)["late_cancellations"] is True
    assert store.read(scenarios.SCENARIO_LEDGER, runs[1]).count() == 13
    assert not store.has(payouts.STATEMENT, Period.of(2019))


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"name": "a", "period": "MAY"}, "Unknown period"),
        ({"name": "a", "bounds": ["midsummer=1"]}, "Unknown bound"),
        ({"name": "a", "rules": ["generous"]}, "Unknown rule"),
        ({"name": "a", "last_day": day("2018-12-31")}, "before its first day"),
        ({"name": "../a"}, "must be named"),
        ({"rules": ["count_twice"]}, "needs a name"),
    ],
)
def test_invalid_scenario_is_rejected(spark, association_dir, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        scenarios.scenario_run(spark, association_dir, **options)
