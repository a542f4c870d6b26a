"""Test that packing places every token from the tokenizer exactly once, with little padding."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duesbook.llm import jobs
from duesbook.llm.encoding import ID_TYPE, Encoder, encode_chunks
from duesbook.llm.layouts import (
    integer_partitions,
    non_negative_least_squares,
    plan_layouts,
)
from duesbook.llm.packing import assemble_sequences, pack_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.tokenizer_file(jobs.PACKING_TOKENIZER)


def encode_with_reference_tokenizer(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_validated_sequence_lengths(chunks, max_length):
    """Assert that chunks are contiguous and fit their sequence, then return sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_path = jobs.tokenizer_file(name)
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    assert encoder.by_word == (name == jobs.PACKING_TOKENIZER)
    rng = np.random.default_rng(4)
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[1:]))) + list(" .,'sS" * 8)
    random_texts = [
        "".join(alphabet[i] for i in rng.choice(len(alphabet), 12)) for _ in range(3000)
    ]
    for texts in (
        [None],
        [*EDGE_CASE_TEXTS, "ends in a", ". begins so"],
        random_texts,
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == encode_with_reference_tokenizer(tokenizer_path, texts)


def test_integer_partitions_lists_all_partitions_up_to_max_parts():
    assert sorted(integer_partitions(6, 3), key=len) == [
        (6,),
        (1, 5),
        (2, 4),
        (3, 3),
        (1, 1, 4),
        (1, 2, 3),
        (2, 2, 2),
    ]


def test_least_squares_satisfies_optimality_conditions():
    rng = np.random.default_rng(5)
    matrix = rng.integers(3, size=(30, 80)).astype(float)
    target = rng.random(30) * 1e9
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution) / 1e9
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and abs(neg_gradient[solution > 0]).max() < 1e-6
    )


def test_least_squares_finds_packing_missed_by_best_fit():
    # Best-fit decreasing would pair the 4s and need one sixth more sequences.
    [layout] = plan_layouts(np.bincount([4] * 600 + [3] * 1200, minlength=11), 3, 256)
    assert (layout.free, layout.count, dict(layout.runs)) == (0, 600, {3: 2, 4: 1})


@settings(deadline=None, database=None, derandomize=True)
@given(
    counts=st.lists(st.sampled_from([0, 1, 2, 37, 10**11]), min_size=1, max_size=40),
    classes=st.integers(1, 50),
)
def test_layouts_preserve_length_histogram(counts, classes):
    packed_counts = Counter()
    for layout in plan_layouts(np.array([0, *counts]), 3, classes):
        assert (
            0
            <= layout.free
            == len(counts) - sum(length * repeats for length, repeats in layout.runs)
        )
        for length, repeats in layout.runs:
            packed_counts[length] += repeats * layout.count
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_packs_sample_documents_with_under_one_percent_padding(
    spark, medium_dir, vocabulary
):
    texts = read_column_by_id(medium_dir, "documents", "text")
    tokens_by_doc = {
        i: [*token_ids, 1]
        for i, token_ids in zip(
            texts, encode_with_reference_tokenizer(vocabulary, texts.values())
        )
    }
    chunks = jobs.packed_pieces(spark, medium_dir).collect()
    next_start = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            next_start[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        next_start[chunk.doc_id] += chunk.length
        token_ids = tokens_by_doc[chunk.doc_id][chunk.start : next_start[chunk.doc_id]]
        assert chunk.ids_crc32 == zlib.crc32(np.array(token_ids, ID_TYPE))
    assert next_start == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(get_validated_sequence_lengths(chunks, 2048)) > 0.99 * 2048


def test_packing_round_trips_edge_case_long_and_duplicate_documents(
    spark_without_broadcasts, vocabulary
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000)]),
        (None, "no id"),
        *[(77, "the same")] * 40,
    ]
    docs_df = create_df(spark_without_broadcasts, rows, "doc_id long, text string")
    chunks_df = encode_chunks(
        with_conflicting_columns(docs_df, "ids", "length"), vocabulary, 64, end_id=1
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "Offset", "position", "before", "row"), 64
    )
    assert packed_df.columns[5:] == [
        "position",
        "before",
        "row",
        "sequence_id",
        "offset",
    ]

    chunks = packed_df.collect()
    get_validated_sequence_lengths(chunks, 64)
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = Counter(
        (
            c.doc_id,
            c.start,
            sequences[c.sequence_id][4 * c.offset : 4 * (c.offset + c.length)],
        )
        for c in chunks
    )
    assert actual == Counter(
        (doc_id, start, np.array([*ids, 1][start : start + 64], ID_TYPE).tobytes())
        for (doc_id, _), ids in zip(
            rows,
            encode_with_reference_tokenizer(vocabulary, [text for _, text in rows]),
        )
        for start in range(0, len(ids) + 1, 64)
    )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack_chunks(
        encode_chunks(documents(spark, []), vocabulary, 64, 1), 64
    ).isEmpty()


def test_leaves_empty_chunks_unassigned_and_rejects_oversized_chunks(spark):
    chunks_df = create_df(spark, [(1, None), (2, 0), (3, 8)], "doc_id long, length int")
    assignments = rows_of(
        pack_chunks(chunks_df, 8, ["doc_id"]), "doc_id", "sequence_id", "offset"
    )
    assert sorted(assignments) == [(1, None, None), (2, None, None), (3, 0, 0)]
    with pytest.raises(ValueError, match="longer than the window"):
        pack_chunks(chunks_df, 7, ["doc_id"])
