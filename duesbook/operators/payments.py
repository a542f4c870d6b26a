"""Aggregate accounting entries per membership line before joining them to the lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duesbook.functions.money import CENTS, sum_or_zero
from duesbook.operators.skew import shared, skew_join


def as_billed_lines(lines: DataFrame) -> DataFrame:
    """Rename ``id`` to ``line_id``, the join key used by accounting entries."""
    return lines.withColumnRenamed("id", "line_id")


def last_reconciliations(entries: DataFrame) -> DataFrame:
    """Return the latest ``last_rec_date`` for each reconciled line."""
    reconciled_df = entries.filter("line_id IS NOT NULL AND last_rec_date IS NOT NULL")
    return reconciled_df.groupBy("line_id").agg(
        expr("max(last_rec_date) AS last_rec_date")
    )


def with_reconciliation(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``reconciled`` flag and ``rec_date``: the latest reconciliation, else ``date_from``."""
    return (
        as_billed_lines(lines)
        .join(last_reconciliations(entries), "line_id", "left")
        .selectExpr(
            "*",
            "coalesce(last_rec_date, date_from) AS rec_date",
            "last_rec_date IS NOT NULL AS reconciled",
        )
    )


def receipts(entries: DataFrame) -> DataFrame:
    """Return the number of ``entries`` and net amount ``received`` per line, ignoring duplicates."""
    return (
        entries.filter("line_id IS NOT NULL")
        .select("id", "line_id", "credit")
        .distinct()
        .groupBy("line_id")
        .agg(
            expr("count(*) AS entries"), sum_or_zero("credit", CENTS).alias("received")
        )
    )


def unmatched_entries(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct entries whose ``line_id`` is null or matches no line.

    The unmatched ids are computed first. There are usually few enough to broadcast, which avoids
    shuffling the entries for the join.
    """
    entry_line_ids = entries.select("line_id").dropna().distinct()
    unmatched_ids = shared(
        entry_line_ids.join(as_billed_lines(lines), "line_id", "left_anti")
    )
    orphaned_entries = skew_join(
        entries, unmatched_ids, ["line_id"], "left_semi", spread_by=["id"]
    )
    return entries.filter("line_id IS NULL").unionByName(orphaned_entries).distinct()
