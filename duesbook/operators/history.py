"""Reconstruct historical partner states, which the snapshot does not store, from the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duesbook.operators.changes import IS_DELETE, latest_per_key
from duesbook.operators.skew import HotKeys, shared, skew_join
from duesbook.operators.timeline import (
    apply_window_scans,
    lead_scan,
    forward_fill,
    lag_scan,
    running_sum,
)
from duesbook.rules import NO_ORGANISATION

# Partner columns that affect a remittance run and are known to change.
TRACKED_COLUMNS = (
    "active",
    "inactive_id",
    "department_id",
    "department_choice_id",
    "recruiting_organisation_id",
    "partner_up_id",
    "remittance_exist_member",
    "remittance_new_member",
)

# The branch id that a record references, whether or not that branch exists.
NAMED_BRANCH = f"coalesce(department_choice_id, department_id, {NO_ORGANISATION})"


def build_scd2_history(
    base_df: DataFrame,
    changes: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and version of the tracked columns.

    ``valid_from`` is null for the initial state from ``base_df``. ``valid_to`` is exclusive, and
    null for the current version. A delete closes a version without opening a new one.
    """
    state_struct = f"struct({', '.join(tracked_columns)})"
    initial = base_df.selectExpr("id", "NULL AS changed_at", f"{state_struct} AS state")
    updates = changes.selectExpr(
        "id",
        "changed_at",
        "change_id",
        f"if({IS_DELETE}, NULL, {state_struct}) AS state",
    )
    updates = latest_per_key(updates, ["id", "changed_at"], ["change_id"]).drop(
        "change_id"
    )
    changed_ids = changes.select("id").distinct()

    states = initial.join(changed_ids, "id", "left_semi").unionByName(updates)
    transitions = (
        apply_window_scans(states, "id", ["changed_at"], state_before=lag_scan("state"))
        .filter("state IS DISTINCT FROM state_before")
        .selectExpr("id", "changed_at", "state", "if(state IS NULL, 0, 1) AS opens")
    )
    versions = apply_window_scans(
        transitions,
        "id",
        ["changed_at"],
        version=running_sum("opens"),
        valid_to=lead_scan("changed_at"),
    ).filter("opens = 1")

    unchanged = initial.join(changed_ids, "id", "left_anti").withColumn(
        "version", lit(1)
    )
    return versions.unionByName(unchanged, allowMissingColumns=True).selectExpr(
        "id",
        "CAST(version AS int) AS version",
        "changed_at AS valid_from",
        "valid_to",
        "state.*",
    )


def branch_as_of(
    events: DataFrame, partners: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the branch of each event's ``partner`` as of its ``changed_at`` (point-in-time join).

    Events are identified by ``change_id``. ``branch_id`` is null if the partner did not exist at
    that time; ``snapshot_branch_id`` ignores the changes. Events and changes are unioned into one
    timeline, which avoids joining each event to every change of its partner.
    """
    versions = changes.selectExpr(
        "id AS partner",
        "changed_at",
        "change_id",
        "false AS is_event",
        f"struct(if({IS_DELETE}, NULL, {NAMED_BRANCH}) AS branch_id) AS version",
    ).distinct()
    partner_events = events.filter("partner IS NOT NULL").withColumn(
        "is_event", lit(True)
    )
    versioned = apply_window_scans(
        partner_events.unionByName(versions, allowMissingColumns=True),
        "partner",
        ["changed_at", "is_event", "change_id"],
        in_force=forward_fill("version"),
    ).filter("is_event")

    snapshot = partners.selectExpr(
        "id AS partner", f"{NAMED_BRANCH} AS snapshot_branch_id"
    )
    hot_keys = HotKeys(partner_events, ["partner"])
    resolved = skew_join(
        versioned, snapshot, ["partner"], spread_by=["change_id"], hot=hot_keys
    )
    return resolved.selectExpr(
        *events.columns,
        "nvl2(in_force, in_force.branch_id, snapshot_branch_id) AS branch_id",
        "snapshot_branch_id",
    ).unionByName(events.filter("partner IS NULL"), allowMissingColumns=True)


def branch_steps(changes: DataFrame) -> DataFrame:
    """Map each partner change to its ``to_branch_id``. Deletes map to ``NO_ORGANISATION``."""
    return changes.selectExpr(
        "change_id",
        "id AS member_id",
        "changed_at",
        f"if({IS_DELETE}, {NO_ORGANISATION}, {NAMED_BRANCH}) AS to_branch_id",
    )


def with_previous_branch(steps: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``from_branch_id`` from the previous step, falling back to the snapshot.

    ``steps`` must already be deduplicated.
    """
    steps = shared(steps)
    initial = partners.selectExpr(
        "id AS member_id", f"{NAMED_BRANCH} AS to_branch_id"
    ).join(steps.select("member_id").distinct(), "member_id", "left_semi")
    timeline = apply_window_scans(
        steps.unionByName(initial, allowMissingColumns=True),
        "member_id",
        ["changed_at", "change_id"],
        from_branch_id=lag_scan("to_branch_id"),
    )
    return timeline.filter("change_id IS NOT NULL").fillna(
        {"from_branch_id": NO_ORGANISATION}
    )
