"""Pack document chunks into training sequences with little padding.

Spark counts the chunks per length, ``layouts`` turns that histogram into a packing plan using
non-negative least squares, and each chunk is assigned a slot by its rank among chunks of the same
length. Sequences with the same layout have consecutive ids, so shuffle them (``sharding``) before
training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, greatest, least, lit

from duesbook.llm.frames import pack_row_struct, random_position, with_prefix_sum
from duesbook.llm.layouts import Layout, plan_layouts
from duesbook.sources.scratch import materialize

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def pack_chunks(
    chunks: DataFrame,
    max_length: int,
    key_columns: Sequence[str] = ("doc_id", "start"),
    depth: int = 3,
    classes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks whose ``length`` is at most ``max_length``.

    Sequences are numbered from 0, and the chunks in each are contiguous from offset 0. Every row
    gets its own slot, including duplicates. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. A chunk with a null or zero length gets nulls; one that
    is too long raises ``ValueError``.

    Args:
        key_columns: columns that identify a chunk. Together with the seed, they determine which
            chunks are packed together.
        depth, classes: see ``layouts.plan_layouts``.
    """
    rows = materialize(
        chunks.select(
            pack_row_struct(chunks, "sequence_id", "offset"),
            greatest(col("length").cast("long"), lit(0)).alias("length"),
            random_position(seed, *key_columns).alias("position"),
        )
    )
    histogram = np.zeros(max_length + 2, np.int64)
    for length, count in (
        rows.groupBy(least("length", lit(max_length + 1))).count().collect()
    ):
        histogram[length] = count if length else 0
    if histogram[-1]:
        raise ValueError(
            f"{histogram[-1]} pieces are longer than the window of {max_length}"
        )

    runs = _build_run_lookup(
        chunks.sparkSession, plan_layouts(histogram[:-1], depth, classes)
    ).alias("run")
    join_condition = (
        "piece.length = run.length AND before >= first_rank AND before < end_rank"
    )
    return (
        with_prefix_sum(rows, ["length"])
        .alias("piece")
        .join(broadcast(runs), expr(join_condition), "left")
        .selectExpr(
            "row.*",
            "first_sequence + (before - first_rank) DIV repeats AS sequence_id",
            "first_offset + (before - first_rank) % repeats * run.length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into one row per sequence, with chunk ``lengths``.

    The number of chunks per sequence is bounded by the maximum sequence length. No padding is added.
    """
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, length, ids))) AS pieces"
    )
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def _build_run_lookup(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table from chunk length and rank range to sequence and offset.

    Its row count is bounded in terms of the maximum sequence length.
    """
    runs, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            end_rank = next_rank[length] + repeats * layout.count
            runs.append(
                (length, next_rank[length], end_rank, repeats, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + repeats * length
        sequence_id += layout.count
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_RUN_COLUMNS, columns))))
