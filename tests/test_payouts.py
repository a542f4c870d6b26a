"""Tests for stored runs: reruns, settlement, export and backfill."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from duesbook import Period
from duesbook.operators.statement import MEASURE_COLUMNS
from duesbook.plans import advices, payouts, payouts_sql
from duesbook.sources import schemas
from duesbook.sources.store import StoreTransaction, MissingResultError, ResultStore
from tests import association
from tests.association import (
    DECEMBER_STATEMENT,
    to_decimal,
    make_statement_totals,
    line,
)
from tests.tables import (
    add_file,
    assert_matches_sql,
    collect_by_key,
    rows_of,
    write_tables,
)

APRIL = Period.of(2019, "APR")
DECEMBER = Period.of(2019, "DEC")


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def test_rerun_overwrites_calendar_ledger_and_statement(
    spark, association_dir, store_dir
):
    for _ in range(2):
        statement = payouts.remittance_statement(
            spark, association_dir, store_dir=store_dir
        )
    run = payouts.StoredRun(ResultStore(spark, store_dir), DECEMBER)
    assert rows_of(statement) == rows_of(run.statement) == DECEMBER_STATEMENT
    assert rows_of(run.calendar, "year", "period", "new_to") == [
        (2019, "DEC", date(2019, 12, 31))
    ]
    assert run.ledger.count() == 11


def test_december_settlement_uses_stored_april_run(spark, tmp_path, store_dir):
    data_dir = write_tables(tmp_path / "data", **association.tables())
    april = rows_of(payouts.april_statement(spark, data_dir, store_dir=store_dir))
    assert april[-1] == (
        None,
        "TOTAL",
        *make_statement_totals(None, "16.5", None, "10.0", "26.5"),
    )

    # A line with no create_date would add member 113 to April if that run were recomputed.
    add_file(data_dir, "membership_lines", [line(90, 113, "2019-03-01", "2019-12-31")])
    assert (
        rows_of(payouts.remittance_statement(spark, data_dir, 2019, "APR", store_dir))
        != april
    )
    delta = payouts.settlement_delta(spark, data_dir, store_dir=store_dir)
    payout = collect_by_key(delta, "org_id", *MEASURE_COLUMNS)
    assert payout[70] == make_statement_totals(0, "0.0", 1, "5.0", "5.0")
    assert payout[None] == make_statement_totals(0, "0.0", 0, "25.0", "5.0")
    advance = payouts.StoredRun(ResultStore(spark, store_dir), APRIL, advance=True)
    assert rows_of(advance.statement) == april
    assert rows_of(advance.calendar, "run_day") == [(date(2019, 5, 22),)]


def test_settlement_fails_without_stored_april_run(spark, association_dir, store_dir):
    with pytest.raises(MissingResultError, match="period=APR"):
        payouts.settlement_delta(spark, association_dir, store_dir=store_dir)


def test_april_statement_includes_lines_created_through_run_day(spark, tmp_path):
    tables = association.tables()
    tables["membership_lines"] += [
        line(
            90,
            103,
            "2019-03-01",
            "2019-12-31",
            create_date=datetime(2019, 5, 22, 23, 59, 59),
        ),
        line(91, 113, "2019-03-01", "2019-12-31", create_date=datetime(2019, 5, 23)),
    ]
    statement = payouts.april_statement(spark, write_tables(tmp_path, **tables))
    recruited = collect_by_key(statement, "org_id", "recruited")
    assert (recruited[12], recruited[70]) == (1, 0)


def read_csv_rows(directory, columns):
    """Read a directory's CSV files in filename order without Spark, as an external tool would."""
    all_rows = []
    for file in sorted(Path(directory).glob("*.csv")):
        header, *rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header == columns
        all_rows += rows
    return all_rows


def test_repeated_export_does_not_duplicate_rows(spark, association_dir, store_dir):
    payouts.export_results(spark, association_dir, store_dir=store_dir)
    december_files = set(Path(store_dir).glob("export/*/year=2019/period=DEC/*"))
    assert (
        payouts.export_results(spark, association_dir, 2019, "APR", store_dir).count()
        == 9
    )
    assert (
        set(Path(store_dir).glob("export/*/year=2019/period=DEC/*")) == december_files
    )
    assert spark.read.parquet(f"{store_dir}/export/ledger").count() == 9 + 11
    assert (
        spark.read.csv(f"{store_dir}/export/ledger_csv", header=True).count() == 9 + 11
    )
    assert (
        len(list(Path(store_dir).glob("_earlier/*/export/*/year=2019/period=APR"))) == 4
    )

    csv_dir = f"{store_dir}/export/statement_csv/year=2019/period=DEC"
    expected = [
        ["" if cell is None else str(cell) for cell in row]
        for row in DECEMBER_STATEMENT
    ]
    assert read_csv_rows(csv_dir, schemas.STATEMENT.names) == expected


def test_advices_partition_by_organisation_and_drop_stale_partitions(
    spark, tmp_path, store_dir
):
    advice_dir = Path(store_dir, "export/advices/year=2019/period=DEC")
    for edits, org_ids in [
        ({}, [10, 11, 12, 70, 71]),
        ({12: {"active": False}}, [10, 11, 70, 71]),
    ]:
        data_dir = write_tables(
            tmp_path / f"data{len(edits)}", **association.tables(edits)
        )
        lines = advices.remittance_advices(spark, data_dir, store_dir=store_dir)
        assert (
            sorted(int(path.name[-2:]) for path in advice_dir.glob("organisation=*"))
            == org_ids
        )
    assert sum(amount for [amount] in rows_of(lines, "amount")) == to_decimal("31.5")
    assert [
        row[2:] for row in read_csv_rows(advice_dir / "organisation=70", lines.columns)
    ] == [
        ["1", "recruiter", "113", "new", "", "5.0"],
        ["2", "umbrella", "101", "new", "", "2.5"],
        ["3", "umbrella", "104", "renewal", "", "2.5"],
        ["4", "umbrella", "105", "renewal", "", "2.5"],
    ]


def test_backfill_resumes_after_failure_and_recomputes_on_new_input(
    spark, tmp_path, store_dir, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", **association.tables())
    write_runs = StoreTransaction.write_runs
    build_statements = payouts.build_statements
    calls = []

    def write_and_fail_once_on_second_year(txn, table, df, periods):
        write_runs(txn, table, df, periods)
        calls.append(periods[0].year)
        if len(calls) == 3:
            raise InterruptedError

    def build_statements_spy(*args):
        calls.append("pass")
        return build_statements(*args)

    def check_backfill():
        backfill = payouts.statement_backfill(spark, data_dir, store_dir)
        assert_matches_sql(backfill, data_dir, payouts_sql.STATEMENT_BACKFILL)

    monkeypatch.setattr(
        StoreTransaction, "write_runs", write_and_fail_once_on_second_year
    )
    monkeypatch.setattr(payouts, "build_statements", build_statements_spy)
    with pytest.raises(InterruptedError):
        check_backfill()
    check_backfill()
    check_backfill()
    assert calls == ["pass", 2018, 2019, 2019]

    add_file(data_dir, "membership_lines", [line(90, 101, "2018-03-01", "2018-12-31")])
    check_backfill()
    assert calls[4:] == ["pass", 2018, 2019]


def test_backfill_handles_mistyped_and_placeholder_years(spark, tmp_path):
    tables = association.tables()
    tables["membership_lines"] += [
        line(90, 101, "0001-01-01", "9999-12-31"),
        line(91, 102, "0219-03-01", "2019-12-31"),
        line(92, 103, "9999-12-31", "9999-12-31"),
    ]
    data_dir = write_tables(tmp_path, **tables)
    backfill = payouts.statement_backfill(spark, data_dir)
    assert_matches_sql(backfill, data_dir, payouts_sql.STATEMENT_BACKFILL)
