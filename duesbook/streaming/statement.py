"""Incrementally maintain the statement from the partner and line change streams.

The source tables are loaded once, in the first batch. After that, the store holds the state needed
to reclassify any member: a few counters per line, and each partner's record with those counters
summed. Both tables are bucketed by id. A batch appends its changes and reads only the affected
buckets; only organisation-level tables are rewritten. The task count scales with the batch size,
which keeps tasks from growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when

from duesbook.functions import membership
from duesbook.operators.changes import IS_DELETE, latest_changes, latest_per_key
from duesbook.operators.cohorts import with_cohort
from duesbook.operators.ledger import count_members, resolve_groups
from duesbook.operators.organisations import LINKS, PartnerLookup
from duesbook.operators.skew import (
    broadcast_lookup,
    shared,
    shuffle_partitions,
    task_count,
)
from duesbook.operators.statement import sort_statement, statement_from_groups
from duesbook.period import DECEMBER, REPORT_YEAR, Period
from duesbook.rules import Run
from duesbook.sources import schemas
from duesbook.sources.schemas import INT, LONG, TEXT, TIMESTAMP, build_schema
from duesbook.sources.store import StoreTransaction, StoredTable, create_empty_df
from duesbook.sources.tables import read_table, stream_table
from duesbook.streaming.runner import (
    FILES_PER_BATCH,
    run_available_batches,
    open_stream_store,
)

_STREAMED = ("partner_changes", "line_changes")
_GROUP_KEYS = {"run_index": INT, **dict.fromkeys(LINKS, LONG), "cohort": TEXT}
# Source rows are treated as inserts with a null timestamp, so any change supersedes them.
_CHANGE = {"changed_at": TIMESTAMP, "change_id": LONG, "op": TEXT}
# Counts of paid lines that start before the period, start within it, and renew for it.
_TALLIES = dict.fromkeys(("paid_before", "paid_within", "renewing_lines"), LONG)
_RECORD = {
    name: schemas.PARTNERS[name].dataType
    for name in (
        *PartnerLookup.COLUMNS,
        "inactive_id",
        "department_id",
        "department_choice_id",
        "recruiting_organisation_id",
        "create_date",
        "membership_start",
    )
}

MEMBER_COUNTS = StoredTable("member_counts", build_schema(**_GROUP_KEYS, members=LONG))
DIRECTORY = StoredTable(
    "directory",
    build_schema(op=TEXT, **{name: _RECORD[name] for name in PartnerLookup.COLUMNS}),
)
STATEMENT = StoredTable("statement", schemas.TIERED_STATEMENT)


def stream_statement(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the period's statement with all partner and line changes applied.

    The store keeps member counts by cohort and organisation links. Each batch reclassifies only the
    affected members and adjusts those counts. The counts are then priced against the current
    organisation records, so a new rate or parent applies to every member.
    The bucket count is fixed to the number of shuffle partitions when the store is first written.
    """
    run = Run(Period.of(year, period))
    store = open_stream_store(spark, store_dir, f"stream_statement/{run.period}")

    def process_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        _apply_change_batch(txn, data_dir, run, batch)

    partner_stream, line_stream = (
        stream_table(spark, data_dir, name, files_per_batch).selectExpr(
            f"struct(*) AS {name}"
        )
        for name in _STREAMED
    )
    stream = partner_stream.unionByName(line_stream, allowMissingColumns=True)
    run_available_batches(stream, store, process_batch)
    if not store.has(STATEMENT):
        with store.publish() as txn:
            process_batch(txn, create_empty_df(spark, stream.schema))
    return sort_statement(store.read(STATEMENT))


def define_keyed_tables(num_buckets: int) -> tuple[StoredTable, StoredTable]:
    """Define the lines and members tables, hash-bucketed by id."""
    bucket_expr = f"int(pmod(xxhash64(id), {num_buckets}))"
    lines_schema = build_schema(id=LONG, **_CHANGE, partner=LONG, **_TALLIES)
    members_schema = build_schema(**_RECORD, **_CHANGE, **_TALLIES)
    return (
        StoredTable("lines", lines_schema, merge=latest_changes, bucket=bucket_expr),
        StoredTable(
            "members", members_schema, merge=_merge_members, bucket=bucket_expr
        ),
    )


def _apply_change_batch(
    txn: StoreTransaction, data_dir: str, run: Run, batch: DataFrame
) -> None:
    def read_as_inserts(table: str) -> DataFrame:
        return read_table(txn.spark, data_dir, table).withColumn("op", lit("insert"))

    lines, members = define_keyed_tables(
        txn.notes.setdefault("buckets", shuffle_partitions(batch))
    )
    partner_changes, line_changes = (
        batch.filter(f"{name} IS NOT NULL").select(f"{name}.*") for name in _STREAMED
    )
    records = latest_per_key(
        partner_changes.select(*_RECORD, *_CHANGE), ["id"], list(_CHANGE)
    )
    line_updates = latest_changes(line_changes)
    if txn.has(members):
        num_tasks = task_count(txn.spark, batch.count())
    else:
        partners = read_as_inserts("partners")
        all_lines = read_as_inserts("membership_lines")
        num_tasks = task_count(
            txn.spark, batch.count() + partners.count() + all_lines.count()
        )
        # Unless these ids are broadcast, the join shuffles the lines to the same partition count.
        changed_ids = line_updates.select("id").repartition(num_tasks, "id")
        unchanged = all_lines.filter(membership.is_paid()).join(
            changed_ids, "id", "left_anti"
        )
        line_updates = _union_by_name(line_updates, unchanged)
        records = _union_by_name(records, partners)

    line_tallies = _with_line_tallies(line_updates, read_as_inserts("products"), run)
    deltas = _compute_tally_deltas(
        *_upsert(txn, lines, line_tallies, num_tasks), num_tasks
    )
    member_updates = _merge_members(
        _union_by_name(records, deltas).repartition(num_tasks, "id")
    )
    before, after = _upsert(txn, members, member_updates, num_tasks)

    retractions = _count_cohort_members(before, run).withColumn(
        "members", -col("members")
    )
    counts = (
        _read_or_empty(txn, MEMBER_COUNTS)
        .unionByName(retractions)
        .unionByName(_count_cohort_members(after, run))
    )
    counts = counts.groupBy(*_GROUP_KEYS).agg(expr("sum(members) AS members"))
    txn.write(MEMBER_COUNTS, counts.filter("members <> 0"))

    lookup = PartnerLookup(_update_directory(txn, members, after), narrowed=True)
    groups = resolve_groups(txn.read(MEMBER_COUNTS), lookup, [run])
    txn.write(STATEMENT, statement_from_groups(groups, lookup.partners))


def _union_by_name(rows: DataFrame, other: DataFrame) -> DataFrame:
    return rows.unionByName(other, allowMissingColumns=True)


def _read_or_empty(txn: StoreTransaction, table: StoredTable) -> DataFrame:
    return (
        txn.read(table) if txn.has(table) else create_empty_df(txn.spark, table.schema)
    )


def _read_by_ids(
    txn: StoreTransaction, table: StoredTable, ids: DataFrame
) -> DataFrame:
    """Read the current rows for the given ids, scanning only their buckets."""
    df = txn.read_buckets(table, table.buckets_of(ids))
    return table.merge(df.join(ids.select("id"), "id", "left_semi"))


def _upsert(
    txn: StoreTransaction, table: StoredTable, changes: DataFrame, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Append changes (one per id) and return the affected rows before and after the upsert."""
    snapshot = StoreTransaction(txn, txn.number)
    # Each task writes an equal range of buckets, which may be several buckets or part of one.
    salted_bucket = (
        f"bigint({table.bucket}) * {num_tasks} + pmod(hash(id), {num_tasks})"
    )
    partition_id = expr(f"int(({salted_bucket}) div {txn.notes['buckets']})")
    changes = txn.append(
        table, changes.repartitionById(num_tasks, partition_id), dealt=True
    )
    if not snapshot.has(table):
        return create_empty_df(txn.spark, table.schema), changes
    before = shared(_read_by_ids(snapshot, table, changes))
    return before, table.merge(before.unionByName(changes).repartition(num_tasks, "id"))


def _with_line_tallies(lines: DataFrame, products: DataFrame, run: Run) -> DataFrame:
    """Add columns with each line's contribution (0 or 1) to its partner's ``_TALLIES``."""
    flags = products.selectExpr("id AS membership_id", "membership_product")
    is_eligible = expr(f"membership_product AND NOT {IS_DELETE}") & membership.is_paid()
    conditions = (
        col("date_from") < run.period.new_from,
        membership.in_new_member_window("date_from", run.period),
        membership.renews(run.period),
    )
    tallies = {
        name: when(is_eligible & cond, 1).otherwise(0)
        for name, cond in zip(_TALLIES, conditions)
    }
    return lines.join(broadcast_lookup(flags), "membership_id", "left").withColumns(
        tallies
    )


def _compute_tally_deltas(
    before: DataFrame, after: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the net change in ``_TALLIES`` per partner, given lines before and after an upsert.

    Lines are pre-aggregated because the merge with partner records sorts full-width rows.
    """
    retractions = before.withColumns({name: -col(name) for name in _TALLIES})
    any_nonzero = " OR ".join(f"{name} <> 0" for name in _TALLIES)
    deltas = after.unionByName(retractions).filter(
        f"partner IS NOT NULL AND ({any_nonzero})"
    )
    sums = [expr(f"sum({name}) AS {name}") for name in _TALLIES]
    # Repartition: stored lines compress so well that one scan task would sum millions of partners.
    return (
        deltas.repartition(num_tasks, "id")
        .groupBy(col("partner").alias("id"))
        .agg(*sums)
    )


def _merge_members(rows: DataFrame) -> DataFrame:
    """Return each partner's latest record and summed tallies. Tally-only rows have null ``op``."""
    fields = [name for name in (*_RECORD, *_CHANGE) if name != "id"]
    latest = expr(
        f"max_by(struct({', '.join(fields)}), struct({', '.join(_CHANGE)})) AS latest"
    )
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _TALLIES]
    return rows.groupBy("id").agg(latest, *sums).select("id", "latest.*", *_TALLIES)


def _count_cohort_members(members: DataFrame, run: Run) -> DataFrame:
    # Any date in the period works as a new member's first paid date, so use the start date.
    is_new_member = expr("paid_before = 0 AND paid_within > 0")
    cohort_inputs = {
        "first_paid_0": when(is_new_member, run.period.new_from),
        "renewing_0": col("renewing_lines") > 0,
    }
    classified = with_cohort(
        members.filter(f"NOT {IS_DELETE}").withColumns(cohort_inputs), [run]
    )
    return count_members(classified.filter("cohort IS NOT NULL"))


def _update_directory(
    txn: StoreTransaction, members: StoredTable, changed: DataFrame
) -> DataFrame:
    """Update the lookup table of organisations and referenced partners; return those that exist.

    A dangling id is stored as a placeholder row, so it is looked up only once.
    """
    existing = _read_or_empty(txn, DIRECTORY)
    updates = changed.join(existing.selectExpr("id", "true AS is_known"), "id", "left")
    updates = updates.filter(~membership.is_person() | col("is_known")).select(
        existing.columns
    )
    txn.write(DIRECTORY, existing.join(changed, "id", "left_anti").unionByName(updates))

    def add_missing(linked_ids: DataFrame) -> None:
        existing = txn.read(DIRECTORY)
        missing = shared(
            linked_ids.toDF("id").dropna().distinct().join(existing, "id", "left_anti")
        )
        resolved = missing.join(_read_by_ids(txn, members, missing), "id", "left")
        txn.write(DIRECTORY, existing.unionByName(resolved.select(existing.columns)))

    add_missing(txn.read(MEMBER_COUNTS).select(explode(array(*LINKS))))
    add_missing(txn.read(DIRECTORY).select("partner_up_id"))
    return txn.read(DIRECTORY).filter(f"NOT {IS_DELETE}")
