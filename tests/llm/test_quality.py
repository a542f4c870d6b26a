"""Test that the quality classifier is accurate on held-out data and uses only text features."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from duesbook.llm import jobs
from duesbook.llm.quality import fit_quality, quality_score, term_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_by_key, rows_of

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam_text(seed):
    # Synthetic low-quality text.
    return generate_text(60, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(60, seed) if seed % 4 else generate_spam_text(seed)
        for seed in range(40)
    ]
    return documents(spark, texts), create_df(
        spark, [(i, int(i % 4 > 0)) for i in range(40)], LABELS_SCHEMA
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "large_dir"])
def test_held_out_recall_is_high_for_both_classes(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    labels = read_column_by_id(data_dir, "labels", "quality")
    scored = jobs.quality_scores(spark, data_dir).collect()
    assert len(scored) == len(read_column_by_id(data_dir, "documents", "source"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        predictions = [
            r.predicted for r in scored if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions)


def test_scores_ignore_held_out_labels_and_extra_columns(spark, small_dir, tmp_path):
    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = jobs.read_corpus(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = with_conflicting_columns(
        jobs.read_corpus(spark, small_dir, "documents"), "lang", "source"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        jobs.quality_scores(spark, str(data_dir)) for data_dir in (small_dir, tmp_path)
    )
    assert collect_by_key(after_df, "doc_id", "score") == collect_by_key(
        before_df, "doc_id", "score"
    )


def test_score_is_weighted_vote_of_nearest_neighbours(spark, examples):
    random_labels_df = create_df(
        spark, [(i, zlib.crc32(bytes([i])) % 2) for i in range(40)], LABELS_SCHEMA
    )
    model = fit_quality(examples[0], random_labels_df)
    texts = pa.array([generate_text(50, seed) for seed in range(100, 120)])
    expected = []
    for terms in term_vectors(texts):
        vector = (terms - model.centre) @ model.axes
        cosines = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-cosines)[:5]
        expected.append(
            np.average(model.labels[nearest], weights=cosines[nearest].clip(0))
        )
    assert model.score(texts, voters=5) == pytest.approx(expected, abs=1e-8)


def test_training_and_scoring_handle_edge_case_rows(spark, examples):
    docs_df, labels_df = examples
    edge_case_labels_df = create_df(
        spark, [(None, 0), (1, None), (2, 7), (3, 1), (999, 0)], LABELS_SCHEMA
    )
    train_df = docs_df.union(docs_df).union(
        create_df(spark, [(None, "no id")], "doc_id long, text string")
    )
    model = fit_quality(
        with_conflicting_columns(train_df, "id", "label", "quality"),
        labels_df.union(edge_case_labels_df),
    )
    assert (len(model.labels), model.labels.mean()) == (40, 0.75)

    test_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_text(400_000, 50),
            generate_spam_text(51),
            generate_spam_text(51),
        ],
    )
    scores = [score for [score] in rows_of(test_df, quality_score(spark, model))]
    assert scores[:4] == [0.75] * 4 and scores[-3:] == [1, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


def test_score_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, ["the same words"] * 10 + [generate_spam_text(1)])
    model = fit_quality(
        docs_df, create_df(spark, [(i, int(i < 3)) for i in range(11)], LABELS_SCHEMA)
    )
    assert model.score(pa.array(["the same words"]), voters=2) == [0.3]


def test_training_respects_max_examples_and_handles_empty_input(spark, examples):
    docs_df, labels_df = examples
    assert len(fit_quality(docs_df, labels_df, max_examples=12).examples) == 12
    for model in (
        fit_quality(docs_df, labels_df.limit(0)),
        fit_quality(docs_df.limit(0), labels_df),
    ):
        assert set(rows_of(docs_df, quality_score(spark, model))) == {(1.0,)}
