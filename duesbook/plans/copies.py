"""Source table replicas that support inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesbook.operators.changes import apply_changes, latest_changes
from duesbook.sources.schemas import SOURCE_SCHEMAS
from duesbook.sources.store import StoreTransaction, ResultStore, StoredTable, StoreView
from duesbook.sources.tables import read_table


class MergeOnReadTable:
    """A base snapshot and the latest change per id, merged at read time.

    An upsert writes only its changes and never rewrites the table. Change timestamps and
    tombstones are retained, so batches are idempotent and can be applied in any order.
    """

    def __init__(self, table: str, change_table: str):
        self._source = table
        self._base = StoredTable(f"{table}/base", SOURCE_SCHEMAS[table])
        self._changes = StoredTable(
            f"{table}/changes", SOURCE_SCHEMAS[change_table], merge=latest_changes
        )

    def create(self, store: ResultStore, data_dir: str) -> None:
        """Copy the source table into the store if the base snapshot does not exist."""
        if not store.has(self._base):
            with store.publish() as txn:
                txn.write(
                    self._base,
                    read_table(store.spark, data_dir, self._source, check=True),
                )

    def upsert(self, txn: StoreTransaction, changes: DataFrame) -> None:
        """Stage changes, which take effect when the transaction commits."""
        txn.append(self._changes, latest_changes(changes))

    def read(self, store: StoreView) -> DataFrame:
        """Return the current rows by applying the changes to the base snapshot."""
        return apply_changes(store.read(self._base), store.read(self._changes))


PARTNER_REPLICA = MergeOnReadTable("partners", "partner_changes")
LINE_REPLICA = MergeOnReadTable("membership_lines", "line_changes")
