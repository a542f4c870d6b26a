"""Tests for jobs that merge changes into stored tables or write side outputs."""

from datetime import datetime

from duesbook import Period
from duesbook.plans import (
    books,
    payouts,
    rules_sql,
    updates,
    updates_sql,
    variants,
    variants_sql,
)
from duesbook.sources.store import ResultStore
from tests import association, odd_rows
from tests.association import line
from tests.tables import (
    add_file,
    assert_matches_sql,
    collect_by_key,
    count_parquet_rows,
    write_tables,
)


def test_partner_merge_handles_out_of_order_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    tables = odd_rows.tables()
    changes = sorted(tables["partner_changes"], key=lambda change: change["changed_at"])
    older, newer = changes[:80], changes[80:]
    for index, batch in enumerate([newer, older, older]):
        data_dir = write_tables(
            tmp_path / str(index), **{**tables, "partner_changes": batch}
        )
        merged = updates.merge_partner_changes(spark, data_dir, str(tmp_path / "store"))
    assert_matches_sql(merged, odd_dir, updates_sql.MERGE_PARTNER_CHANGES)


def apply_changes_sequentially(rows, changes):
    """Return the rows after applying upserts and deletes in chronological order."""
    rows_by_id = {row["id"]: row for row in rows}
    for change in sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        rows_by_id[change["id"]] = change
    return [row for row in rows_by_id.values() if row.get("op") != "delete"]


def test_ledger_merge_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert not updates.merge_ledger_changes(
        spark, odd_dir, store_dir=str(tmp_path)
    ).isEmpty()
    assert updates.merge_ledger_changes(
        spark, odd_dir, store_dir=str(tmp_path)
    ).isEmpty()
    tables = odd_rows.tables()
    updated_dir = write_tables(
        tmp_path / "edited",
        partners=apply_changes_sequentially(
            tables["partners"], tables["partner_changes"]
        ),
        membership_lines=apply_changes_sequentially(
            tables["membership_lines"], tables["line_changes"]
        ),
        products=tables["products"],
    )
    stored = payouts.read_current_ledger(
        ResultStore(spark, str(tmp_path)), Period.of(2019)
    )
    assert_matches_sql(stored, updated_dir, f"FROM {rules_sql.LEDGER}")


def test_ledger_merge_applies_latest_change_and_writes_only_changed_rows(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **association.tables())
    store_dir = tmp_path / "store"
    payouts.member_ledger(spark, data_dir, store_dir=str(store_dir))
    existing_files = set(store_dir.rglob("*.parquet"))
    change = {"changed_at": datetime(2020, 2, 1), "op": "update"}
    changes = [
        line(90, 114, "2019-01-01", "2019-12-31", change_id=1, **change),
        {"id": 90, "change_id": 2, **change},
        line(91, 115, "2019-01-01", "2019-12-31", change_id=3, **change),
    ]
    add_file(data_dir, "line_changes", changes)
    merged = updates.merge_ledger_changes(spark, data_dir, store_dir=str(store_dir))
    assert collect_by_key(merged, "member_id", "action") == {115: "insert"}
    assert count_parquet_rows(set(store_dir.rglob("*.parquet")) - existing_files) == 1

    payouts.member_ledger(spark, data_dir, store_dir=str(store_dir))
    assert (
        payouts.read_current_ledger(
            ResultStore(spark, str(store_dir)), Period.of(2019)
        ).count()
        == 11
    )


def test_reassigning_line_twice_deletes_intermediate_member_from_ledger(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **association.tables())

    def reassign_line(change_id, member_id):
        change = {
            "change_id": change_id,
            "changed_at": datetime(2020, 2, 1),
            "op": "update",
        }
        add_file(
            data_dir,
            "line_changes",
            [line(3, member_id, "2019-04-30", "2019-12-31", **change)],
        )
        merged = updates.merge_ledger_changes(
            spark, data_dir, store_dir=str(tmp_path / "store")
        )
        return collect_by_key(merged, "member_id", "action")

    assert reassign_line(1, 114) == {102: "delete", 114: "insert"}
    assert reassign_line(2, 115) == {114: "delete", 115: "insert"}


def test_every_journal_entry_is_matched_or_stored_as_unmatched(
    spark, odd_dir, tmp_path
):
    matched = books.payment_matching(spark, odd_dir, str(tmp_path))
    unmatched = ResultStore(spark, str(tmp_path)).read(books.UNMATCHED_ENTRIES)
    expected_sql = "SELECT DISTINCT * FROM move_lines ANTI JOIN membership_lines l ON l.id = line_id"
    assert_matches_sql(unmatched, odd_dir, expected_sql)
    entry_ids = {entry["id"] for entry in odd_rows.tables()["move_lines"]}
    assert sum(row.entries for row in matched.collect()) + unmatched.count() == len(
        entry_ids
    )


def test_partners_of_listed_products_are_stored_per_period(spark, odd_dir, tmp_path):
    variants.lines_by_product_list(spark, odd_dir, store_dir=str(tmp_path))
    periods = [Period.of(2019, "APR"), Period.of(2019, "DEC")]
    stored = ResultStore(spark, str(tmp_path)).read_runs(
        variants.LISTED_PARTNERS, periods
    )
    expected_sql = (
        f"SELECT DISTINCT period, partner FROM ({variants_sql.LINES_BY_PRODUCT_LIST})"
    )
    assert_matches_sql(stored.drop("year"), odd_dir, expected_sql)
