"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated until its target is met, and split into
fixed-size blocks. The schedule has one slot per block. Slot i maps to the golden-ratio point
i / phi modulo 1, and the cumulative weights assign that point to a source. Every contiguous range
of the schedule, not just the whole, therefore approximates the target proportions.

The points lie on a grid with one point per slot. Each grid point is thus drawn exactly once, and
every source gets exactly the number of slots that its target requires.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    try_divide,
    xxhash64,
)

from duesbook.llm.frames import pack_row_struct, random_position, with_prefix_sum
from duesbook.operators.skew import HotKeys, skew_join
from duesbook.sources.scratch import materialize

CHUNK_COLUMNS = ("slot", "offset", "epoch", "start", "length")

# Bin size used to turn the range join between points and sources into an equi-join.
_POINTS_PER_CELL = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def source_key() -> Column:
    """Return a null-safe join key for the ``source`` column."""
    return expr("coalesce(concat('=', source), '') AS source_key")


def source_sizes(documents: DataFrame) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. A null source forms its own group."""
    return documents.groupBy("source").agg(
        expr("sum(greatest(size, 0L)) AS source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", lit(list(weights))[source_index % len(weights)])


def with_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add ``target``, allocating ``fraction`` of the total size across sources by ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``, and the excess is redistributed by
    weight until none exceeds its cap. Sources with a null or non-positive weight get a target of 0.
    The unpartitioned windows here run over one row per source, never over documents.
    """
    sources = sources.select(
        pack_row_struct(sources, "target"),
        "source_size",
        expr("greatest(double(weight), 0) AS weight"),
        expr(f"if(weight > 0, source_size * double({max_epochs}), 0) AS cap"),
    )
    # Water-filling: sources reach their caps in this order. If exactly the preceding ones were
    # capped, the rest would get `level` per unit of weight; the true level is the maximum of these.
    window = Window.orderBy(expr("try_divide(cap, weight)"), "weight")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    budget = F.sum("source_size").over(window.rowsBetween(first, last)) * fraction
    preceding_caps = F.sum("cap").over(window.rowsBetween(first, 0)) - col("cap")
    preceding_weight = F.sum("weight").over(window.rowsBetween(first, 0)) - col(
        "weight"
    )
    remaining_weight = (
        F.sum("weight").over(window.rowsBetween(first, last)) - preceding_weight
    )
    level = F.max("level").over(window.rowsBetween(first, last))
    return sources.withColumn(
        "level", try_divide(budget - preceding_caps, remaining_weight)
    ).select("row.*", least("cap", level * col("weight")).alias("target"))


def mix_sources(
    documents: DataFrame,
    targets: DataFrame,
    id_columns: Sequence[str] = ("doc_id",),
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Mix sources to their targets, returning one row per document chunk in a schedule slot.

    A chunk has its document's columns plus ``CHUNK_COLUMNS``, which replace any of the same name:
    ``length`` tokens from ``start`` in the document are placed at ``offset`` in ``slot``, during
    the source's ``epoch``. Slots are numbered from 0 and are full, except at most one per source.
    Each source contributes exactly its rounded target, and no document is repeated until all
    documents of its source have appeared.

    Documents with a null or non-positive size, or whose source has no target, produce no chunks.
    Duplicate rows count as separate documents. The result does not depend on the partitioning.

    Args:
        documents: rows with ``source`` and ``size``. They are scanned twice and their columns are
            copied to every chunk, so pass a materialized table without the text.
        targets: one row per ``source``, with ``source_size`` and ``target``.
        id_columns: columns that identify a document. Together with the seed they set the order.
    """
    running_window = Window.orderBy("source_key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    quotas = materialize(
        targets.select(
            source_key(), "source_size", expr("bigint(round(target)) AS quota")
        )
        .filter("source_size > 0 AND quota > 0")
        .withColumn("blocks", expr(f"(quota - 1) DIV {block_size} + 1"))
        .withColumn("first_point", F.sum("blocks").over(running_window) - col("blocks"))
    )
    slots = _assign_shuffled_blocks(_build_schedule(quotas, seed), block_size, seed)

    nonempty_df = documents.filter("size > 0").select(
        pack_row_struct(documents, *CHUNK_COLUMNS),
        source_key(),
        col("size").cast("long"),
        random_position(seed, *id_columns).alias("position"),
    )
    doc_offsets = with_prefix_sum(
        nonempty_df, ["source_key"], weight="size", ties=["size"]
    )
    hot_keys = HotKeys(quotas, ["source_key"], weight="source_size")
    return (
        skew_join(
            doc_offsets,
            quotas,
            ["source_key"],
            "inner",
            spread_by=["position"],
            hot=hot_keys,
        )
        .filter("before < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - before - 1) DIV source_size)) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + before AS head")
        .selectExpr("*", "least(head + size, quota) AS tail")
        .selectExpr(
            "*",
            f"explode(sequence(head DIV {block_size}, (tail - 1) DIV {block_size})) AS block",
        )
        .join(slots, ["source_key", "block"])
        .selectExpr("*", f"greatest(head, block * {block_size}) AS cut")
        .selectExpr(
            "row.*",
            "slot",
            f"cut % {block_size} AS offset",
            "epoch",
            "cut - head AS start",
            f"least(tail, (block + 1) * {block_size}) - cut AS length",
        )
    )


def mix_whole_texts(
    documents: DataFrame,
    compute_targets: Callable[[DataFrame], DataFrame],
    seed: int = 0,
) -> DataFrame:
    """Resample whole rows (``doc_id``, ``source``, ``text``) to meet per-source word targets.

    The document at which a source's target is reached is rounded to a whole number of copies, and
    duplicate rows are rounded the same way. Texts without words are dropped. All columns are kept,
    and no text is shuffled unless there are too many sources to broadcast.

    Args:
        compute_targets: returns the targets for a table of each row's ``source`` and ``size``.
    """
    nonempty_df = documents.filter(col("text").rlike(_WORD_PATTERN)).select(
        pack_row_struct(documents),
        "source",
        "text",
        xxhash64("doc_id", "text").alias("key"),
    )
    doc_sizes = materialize(
        nonempty_df.select("source", "key", word_count("text").alias("size"))
    )
    chunks = mix_sources(doc_sizes, compute_targets(doc_sizes), ["key"], seed=seed)
    position = random_position(seed, "key").alias("position")
    # Copy counts never increase along a source's shuffled order, so a few ranges per source suffice.
    copy_ranges = materialize(
        chunks.selectExpr("source", "key", "0 AS size", "length")
        .unionByName(doc_sizes, allowMissingColumns=True)
        .groupBy(source_key(), position)
        .agg(expr("int(round(sum(length) / sum(size))) AS copies"))
        .filter("copies > 0")
        .groupBy("source_key", "copies")
        .agg(expr("min(position) AS first"), expr("max(position) AS last"))
    )
    positioned_df = nonempty_df.select("row", source_key(), position)
    hot_keys = HotKeys(doc_sizes.select(source_key()), ["source_key"])
    return (
        skew_join(
            positioned_df,
            copy_ranges,
            ["source_key"],
            "inner",
            spread_by=["position"],
            hot=hot_keys,
        )
        .filter("position BETWEEN first AND last")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def golden_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride near ``num_slots`` / phi that visits every grid point.

    Smaller terms in the continued fraction of stride / num_slots give a lower discrepancy.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(ideal - 256, 1), ideal + 257), key=lambda stride: abs(stride - ideal)
    )
    return min(
        [stride for stride in candidates if math.gcd(stride, num_slots) == 1][:8],
        key=sum_partial_quotients,
    )


def _build_schedule(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``turn``, its 0-based rank among that source's slots."""
    num_slots = quotas.agg(F.sum("blocks")).first()[0] or 1
    point_sql = f"bigint(pmod(cast(id AS decimal(19)) * {golden_stride(num_slots)} + {seed}, {num_slots}))"
    points = quotas.sparkSession.range(num_slots).selectExpr(
        "id AS position", f"{point_sql} AS point"
    )
    cell_bounds_sql = f"first_point DIV {_POINTS_PER_CELL}, (first_point + blocks - 1) DIV {_POINTS_PER_CELL}"
    # Force a sort-merge join: the cells grow with the schedule, which Spark's size estimate misses.
    source_cells = quotas.selectExpr(
        "*", f"explode(sequence({cell_bounds_sql})) AS cell"
    ).hint("merge")
    assigned_df = (
        points.withColumn("cell", expr(f"point DIV {_POINTS_PER_CELL}"))
        .join(source_cells, "cell")
        .filter("point >= first_point AND point < first_point + blocks")
        .select("source_key", "source_size", "position")
    )
    ranked_df = with_prefix_sum(
        materialize(assigned_df), ["source_key"], span=num_slots
    )
    return ranked_df.selectExpr(
        "source_key", "source_size", "position AS slot", "before AS turn"
    )


def _assign_shuffled_blocks(
    schedule: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block`` of its source, shuffling blocks that start in the same epoch."""
    slots = schedule.selectExpr("*", f"turn * {block_size} DIV source_size AS epoch")
    slots = materialize(
        slots.withColumn("position", random_position(seed, "source_key", "turn"))
    )
    first_block_sql = f"(epoch * source_size + {block_size - 1}) DIV {block_size}"
    return with_prefix_sum(slots, ["source_key", "epoch"], ties=["turn"]).selectExpr(
        "source_key", f"{first_block_sql} + before AS block", "slot"
    )
