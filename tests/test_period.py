from datetime import date

import pytest

from duesbook import Period, Run
from duesbook.operators.runs import label_names
from duesbook.period import add_months
from duesbook.plans import payouts


def test_april_and_december_differ_in_end_date_and_renewal_range():
    april = Period.of(2019, "APR")
    december = Period.of(2019, "DEC")
    assert (april.new_from, april.new_to) == (date(2019, 1, 1), date(2019, 4, 30))
    assert (december.new_from, december.new_to) == (
        date(2019, 1, 1),
        date(2019, 12, 31),
    )
    assert (april.renewal_from, april.renewal_to) == (
        date(2018, 9, 1),
        date(2019, 8, 31),
    )
    assert (december.renewal_from, december.renewal_to) == (
        date(2019, 5, 1),
        date(2019, 11, 30),
    )
    assert april.renewal_cutoff == december.renewal_cutoff == date(2019, 8, 31)
    assert april.tenure_cutoff == december.tenure_cutoff == date(2018, 7, 1)


@pytest.mark.parametrize(
    ("months", "expected"),
    [(-8, date(2019, 4, 30)), (-18, date(2018, 6, 30)), (2, date(2020, 2, 29))],
)
def test_add_months_clamps_to_month_end(months, expected):
    assert add_months(date(2019, 12, 31), months) == expected


def test_with_bounds_accepts_date_or_month_offset():
    period = Period.of(2017).with_bounds(
        renewal_from=5, renewal_to=-2, new_to=date(2017, 11, 3)
    )
    assert period.renewal_from == date(2017, 6, 1)
    assert period.renewal_to == date(2017, 10, 31)
    assert period.new_to == date(2017, 11, 3)
    with pytest.raises(ValueError, match="Unknown bound"):
        period.with_bounds(year=1)


def test_bounds_are_derived_from_year_start_and_end():
    shifted = Period.spanning(date(2018, 7, 1), date(2019, 6, 30), "APR")
    assert (shifted.new_from, shifted.new_to) == (date(2018, 7, 1), date(2018, 10, 30))
    assert (shifted.tenure_cutoff, shifted.renewal_cutoff) == (
        date(2018, 1, 1),
        date(2019, 2, 28),
    )
    assert (
        Period.of(2018, "APR").with_bounds(year_start=6, year_end=date(2019, 6, 30))
        == shifted
    )


@pytest.mark.parametrize(
    "job",
    [
        payouts.remittance_statement,
        payouts.member_ledger,
        payouts.export_results,
        payouts.period_calendar,
    ],
)
def test_unknown_period_is_rejected(spark, association_dir, job):
    with pytest.raises(ValueError, match="Unknown period"):
        job(spark, association_dir, period="dec")


def test_batched_runs_require_distinct_labels_with_matching_names():
    period = Period.of(2019)
    with pytest.raises(ValueError, match="different labels"):
        label_names([Run(period), Run(period)])
    with pytest.raises(ValueError, match="same label names"):
        label_names([Run(period, labels={"a": 1}), Run(period, labels={"b": 2})])
