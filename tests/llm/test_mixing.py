"""Test that source mixing meets targets, interleaves sources evenly and avoids Python UDFs."""

import re
from collections import Counter, defaultdict

import pytest

from duesbook.llm import jobs
from duesbook.llm.mixing import mix_sources, source_sizes, with_targets, word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_by_key, rows_of

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, source_size long, target double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes, weights):
    """Compute reference targets by iteratively capping sources and redistributing the excess."""
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in remaining
        )
        capped = {
            s: 3 * sizes[s] for s in remaining if scale * weights[s] > 3 * sizes[s]
        }
        targets |= capped or {s: scale * weights[s] for s in remaining}
    return targets


@pytest.fixture(scope="module")
def sized(spark):
    return create_df(
        spark,
        [(i, "abbbbbc"[i % 7], 1 + i * 37 % 90) for i in range(700)],
        DOCUMENT_SIZES_SCHEMA,
    )


@pytest.fixture(scope="module")
def targets(spark, sized):
    sizes = collect_by_key(source_sizes(sized), "source", "source_size")
    target_sizes = {"a": 11_000.2, "b": 7_003.0, "c": 1_500.0}
    return create_df(
        spark,
        [(source, sizes[source], target_sizes[source]) for source in sizes],
        TARGETS_SCHEMA,
    )


@pytest.fixture(scope="module")
def pieces(sized, targets):
    return mix_sources(sized, targets, block_size=16).collect()


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = rows_of(documents(spark, EDGE_CASE_TEXTS), word_count("text"))
    assert counts == [(count_words(text),) for text in EDGE_CASE_TEXTS]


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    sizes = {"a": 10_000, "b": 10, "c": 900, "d": 0, "e": 1200, "f": 1200, "g": 300}
    weights = dict(zip(sizes, [1, 2, 3, 1, 2, 2, 0.5]))
    rows = [(source, sizes[source], weights[source]) for source in sizes] + [
        ("h", 0, None)
    ]
    sources_df = create_df(
        spark, rows, "source string, source_size long, weight double"
    )
    actual = collect_by_key(
        with_targets(with_conflicting_columns(sources_df, "cap", "target")),
        "source",
        "target",
    )
    assert actual == pytest.approx(compute_expected_targets(sizes, weights) | {"h": 0})


def test_each_source_meets_target_with_at_most_one_partial_block(pieces):
    sampled_sizes = Counter()
    block_sizes = Counter()
    source_by_slot = {}
    for chunk in sorted(pieces, key=lambda chunk: chunk.offset):
        assert chunk.offset == block_sizes[chunk.slot]
        assert source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        block_sizes[chunk.slot] += chunk.length
        sampled_sizes[chunk.source] += chunk.length
    assert sampled_sizes == {"a": 11_000, "b": 7_003, "c": 1_500}
    assert sorted(block_sizes) == list(range(len(block_sizes)))
    assert sorted(size for size in block_sizes.values() if size != 16) == [8, 11, 12]


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    schedule = [
        source for _, source in sorted({(chunk.slot, chunk.source) for chunk in pieces})
    ]
    totals = Counter(schedule)
    prefix_counts = Counter()
    for length, source in enumerate(schedule, start=1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[s] - totals[s] * length / len(schedule)) < 3
            for s in totals
        )


def test_documents_repeat_only_after_source_is_exhausted(pieces):
    next_start = Counter()
    epoch_counts = defaultdict(Counter)
    for chunk in sorted(pieces, key=lambda chunk: chunk.start):
        assert chunk.start == next_start[chunk.doc_id, chunk.epoch]
        next_start[chunk.doc_id, chunk.epoch] += chunk.length
        epoch_counts[chunk.source][chunk.doc_id] += chunk.length / chunk.size
    assert len(epoch_counts["a"]) == 100 and all(
        1.999 < n < 3.001 for n in epoch_counts["a"].values()
    )
    assert max(epoch_counts["b"].values()) == pytest.approx(1)


def test_mix_depends_on_seed_but_not_partitioning(spark, sized, targets, pieces):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = create_df(session, rows_of(sized)[::-1], DOCUMENT_SIZES_SCHEMA), create_df(
        session, rows_of(targets), TARGETS_SCHEMA
    )
    assert sorted(mix_sources(*inputs, block_size=16).collect()) == sorted(pieces)
    assert sorted(mix_sources(*inputs, block_size=16, seed=1).collect()) != sorted(
        pieces
    )


def test_mix_preserves_extra_columns_and_avoids_udfs_and_cross_joins(
    sized, targets, capsys
):
    mixed_df = mix_sources(
        with_conflicting_columns(sized, "block", "before", "Slot", "row"), targets
    )
    assert (
        mixed_df.columns[3:]
        == "block before row slot offset epoch start length".split()
    )
    assert mixed_df.first().block == "clutter"
    mixed_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_source_mix_handles_edge_case_long_and_duplicate_rows(spark, tmp_path):
    sources = ["", "B", "a", "é", "\uffff", "\U0001f332", None]
    rows = [
        (i, sources[i % 7], text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(50_000)])
    ]
    rows += [(100 + i, sources[i % 5 + 2], generate_text(400, i)) for i in range(60)]
    rows += [(None, None, "no id at all"), *[(500, "B", "the same row")] * 5]
    docs_df = create_df(spark, rows, "doc_id long, source string, text string")
    with_conflicting_columns(docs_df, "size", "target").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes = {
        s: sum(count_words(text) for _, doc_source, text in rows if doc_source == s)
        for s in sources
    }
    expected = compute_expected_targets(sizes, dict(zip(sources, [1, 2, 3] * 3)))

    actual = jobs.source_mix(spark, str(tmp_path)).collect()
    sampled_sizes = Counter()
    assert Counter(row[:2] for row in actual) == Counter(
        (i, count_words(t)) for i, _, t in rows
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(expected, abs=0.5)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_source_mix_samples_nothing_when_corpus_has_no_words(spark, tmp_path, texts):
    with_conflicting_columns(documents(spark, texts), "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.source_mix(spark, str(tmp_path))
    assert rows_of(result_df, "target", "taken") == [(0, 0)] * len(texts)
