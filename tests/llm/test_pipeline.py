"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from duesbook.llm import jobs
from duesbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_mixing import compute_expected_targets, count_words
from tests.llm.test_near_duplicates import brute_force_components
from tests.llm.test_packing import get_validated_sequence_lengths

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def outputs(spark, medium_dir):
    docs_df = jobs.read_corpus(spark, medium_dir, "documents")
    rows_by_stage = {"input": sorted(docs_df.collect())}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        rows_by_stage[name] = sorted(docs_df.collect())
    return rows_by_stage


def test_stages_filter_documents_without_modifying_them(outputs):
    stages = [
        set(outputs[name]) for name in ("mixing", "near_duplicates", "quality", "input")
    ]
    assert stages[0] < stages[1] < stages[2] < stages[3]


def test_quality_stage_drops_low_quality_and_keeps_clean_documents(outputs, medium_dir):
    retained_ids = {row.doc_id for row in outputs["quality"]}
    labels = read_column_by_id(medium_dir, "labels", "quality")
    confusion_matrix = Counter(
        (label, doc_id in retained_ids) for doc_id, label in labels.items()
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_deduplication_keeps_first_document_per_group(outputs):
    rows = outputs["quality"]
    groups = brute_force_components([row.text for row in rows])
    assert outputs["near_duplicates"] == [
        row for i, row in enumerate(rows) if groups[i][2]
    ]


def test_sources_meet_targets_within_half_a_document(outputs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in outputs["near_duplicates"]:
        sizes[row.source] += count_words(row.text)
        max_doc_sizes[row.source] = max(
            max_doc_sizes[row.source], count_words(row.text)
        )
    for row in outputs["mixing"]:
        sampled_sizes[row.source] += count_words(row.text)
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in sizes
    )
    assert max(Counter(outputs["mixing"]).values()) in (2, 3)


def test_every_sampled_document_copy_is_fully_packed(outputs):
    copies = Counter()
    for chunk in outputs["packing"]:
        copies[chunk.doc_id] += chunk.length / chunk.doc_tokens
        assert len(chunk.ids) == 4 * chunk.length
    assert dict(copies) == pytest.approx(
        dict(Counter(row.doc_id for row in outputs["mixing"]))
    )
    get_validated_sequence_lengths(outputs["packing"], jobs.WINDOW)


@pytest.mark.parametrize("count", [0, 100])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, count):
    rows = [
        (i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(50_000)])
    ]
    rows = [*rows, (None, "no id", None), *[(50, "the same row", None)] * 5][:count]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "key", "size", "row", "copies", "id"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    first_chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    )
    expected = {doc_id: 1 for doc_id, text, _ in rows if count_words(text)}
    assert Counter(chunk.doc_id for chunk in first_chunks) == expected
