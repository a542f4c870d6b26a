"""Apply change data capture (CDC) records and compute row-level diffs.

A change table has ``change_id``, ``changed_at``, ``op`` and the full row after the change. Only the
latest change per id is applied, so duplicates, arrival order and batch boundaries have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duesbook.sources.tables import Snapshot

IS_DELETE = "op = 'delete'"


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_fields = ", ".join(name for name in df.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_fields}), struct({', '.join(order_by)})) AS latest"
    )
    columns = [name if name in keys else f"latest.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(latest).selectExpr(*columns)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id.

    Deletes are kept as tombstones so that they supersede older, late-arriving changes.
    """
    return latest_per_key(changes, ["id"], ["changed_at", "change_id"])


def apply_changes(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the output of ``latest_changes`` to a table as deletes and upserts."""
    upserts = latest.filter(f"NOT {IS_DELETE}").selectExpr(*target.columns)
    return target.join(latest, "id", "left_anti").unionByName(upserts)


def apply_snapshot_changes(
    snapshot: Snapshot,
    latest_partner_changes: DataFrame,
    latest_line_changes: DataFrame,
) -> Snapshot:
    """Return the snapshot with the ``latest_changes`` of partners and lines applied."""
    return Snapshot(
        partners=apply_changes(snapshot.partners, latest_partner_changes),
        lines=apply_changes(snapshot.lines, latest_line_changes),
        products=snapshot.products,
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return changed rows with a leading ``action`` column. Deletes carry their old values."""
    row_struct = f"struct({', '.join(old_df.columns)})"
    joined = old_df.selectExpr(key, f"{row_struct} AS old").join(
        new_df.selectExpr(key, f"{row_struct} AS new"), key, "full"
    )
    return (
        joined.filter("old IS DISTINCT FROM new")
        .selectExpr(
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
            " ELSE 'update' END AS action",
            "coalesce(new, old) AS shown",
        )
        .select("action", "shown.*")
    )


def apply_diff(target: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Merge the output of ``diff_tables`` into a table. The merge is idempotent."""
    upserts = diff.filter("action <> 'delete'").select(target.columns)
    return target.join(diff, key, "left_anti").unionByName(upserts)
