"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duesbook.llm import near_duplicates
from duesbook.llm.chosen_paths import ForestConfig, build_leaves
from duesbook.llm.crowds import split_large_buckets
from duesbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from duesbook.llm.shingles import sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_by_key, rows_of


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts):
    shingle_sets, groups = list(map(shingles, texts)), {
        i: {i} for i in range(len(texts))
    }
    for (a, a_shingles), (b, b_shingles) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a_shingles & b_shingles)
        if overlap and 4 * overlap >= 3 * (len(a_shingles) + len(b_shingles) - overlap):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {
        i: (len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    }


def run_near_deduplication(docs_df, **settings):
    groups_df = near_duplicate_groups(docs_df, similarity=SimilarityConfig(**settings))
    return collect_by_key(groups_df, "doc_id", "n_shingles", "component_id", "kept")


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def edited(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_threshold_pairs(count):
    """Generate text pairs with Jaccard similarity 0.75 (30 of 40 distinct shingles shared)."""
    return [
        make_numbered_words(f"p{pair}w", shift, shift + 39)
        for pair in range(count)
        for shift in (0, 5)
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    signatures = sketch(pa.array(make_threshold_pairs(500)), 5, seed=0).field(
        "signature"
    )
    hashes = np.array(
        [np.frombuffer(signature, np.uint16) for signature in signatures.to_pylist()]
    )
    agreement = (hashes[0::2] == hashes[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01) and agreement.std() < 0.045


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig.for_recall(0.75, 0.9).trees
        < ForestConfig.for_recall(0.75, 0.999).trees
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig.for_recall(0.75, 1)


def test_smaller_leaves_reduce_comparisons_for_shared_boilerplate(spark):
    texts = [
        f"{make_numbered_words('common', 0, 40)} {make_numbered_words(f'd{i}w', 0, 45)}"
        for i in range(2000)
    ]
    signatures = sketch(pa.array(texts), 5, seed=0).field("signature").to_pylist()
    signatures_df = create_df(spark, enumerate(signatures), "id long, signature binary")
    comparisons = [
        sum(
            size
            for [size] in rows_of(
                build_leaves(signatures_df, ForestConfig(4, 5, 4), leaf_size, 0), "size"
            )
        )
        for leaf_size in (16, 2000)
    ]
    assert comparisons[0] < comparisons[1]


def test_links_pairs_at_threshold_but_not_below(spark):
    below_threshold = [
        make_numbered_words(f"b{pair}w", shift, shift + 38)
        for pair in range(100)
        for shift in (0, 5)
    ]
    actual = run_near_deduplication(
        documents(spark, make_threshold_pairs(1000) + below_threshold)
    )
    expected = [i - i % 2 for i in range(2000)] + list(range(2000, 2200))
    assert [actual[i][1] for i in range(2200)] == expected


def test_handles_clusters_chains_and_boilerplate_with_small_blocks(
    spark_without_broadcasts,
):
    rng = random.Random(10)
    tight_base = generate_text(150, 1)
    loose_base = generate_text(120, 2)
    texts = [edited(tight_base, rng.randint(0, 2), rng) for _ in range(150)]
    texts += [edited(loose_base, rng.randint(2, 5), rng) for _ in range(120)]
    # Similar pairs far from their cluster centre must also be detected.
    texts += [edited(text, 1, rng) for text in texts[-30:]]
    texts += [
        make_numbered_words("chain", 4 * step, 4 * step + 50) for step in range(60)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(45, seed)}" for seed in range(100, 200)
    ]
    rng.shuffle(texts)
    docs_df = documents(spark_without_broadcasts, texts)
    assert run_near_deduplication(
        docs_df, leaf_size=60, block_rows=25
    ) == brute_force_components(texts)


@pytest.mark.parametrize("rare", [1, 4, 1000])
def test_split_large_buckets_preserves_similar_pairs(spark, rare):
    rng = random.Random(rare)
    buckets = defaultdict(dict)
    rows = []
    for doc_id in range(900):
        bucket_id = doc_id % 30
        settled = rng.random() < 0.4
        extra_shingles = rng.sample(
            range(100, 110 + 3 * bucket_id), rng.randint(bucket_id % 4, 9)
        )
        shingle_set = {*rng.sample(range(24), rng.randint(21, 24)), *extra_shingles}
        buckets[bucket_id][doc_id] = shingle_set, settled
        rows.append((bucket_id, doc_id, settled, len(shingle_set), extra_shingles))
    schema = "family long, id long, settled boolean, n_shingles long, own array<long>"
    split_df = split_large_buckets(create_df(spark, rows, schema), Fraction(3, 4), rare)
    doc_buckets = defaultdict(set)
    active_buckets = defaultdict(set)
    for bucket_id, doc_id, passive in rows_of(split_df, "family", "id", "passive"):
        doc_buckets[doc_id].add(bucket_id)
        if not passive:
            active_buckets[doc_id].add(bucket_id)

    similar_pairs = [
        (a, b)
        for bucket in buckets.values()
        for (a, (a_shingles, a_settled)), (b, (b_shingles, b_settled)) in combinations(
            bucket.items(), 2
        )
        if 4 * len(a_shingles & b_shingles) >= 3 * len(a_shingles | b_shingles)
        and not (a_settled and b_settled)
    ]
    assert len(similar_pairs) > 300
    assert all(
        active_buckets[a] & doc_buckets[b] or active_buckets[b] & doc_buckets[a]
        for a, b in similar_pairs
    )


@pytest.fixture
def seated(monkeypatch):
    """Record the input row count of each `_compare` call."""
    original_compare = near_duplicates._compare
    row_counts = []

    def compare_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return row_counts


def test_avoids_all_pairs_comparison_for_templated_texts(spark, seated):
    texts = [
        f"{make_numbered_words('form', 0, 86)} {make_numbered_words(f'd{i}w', 0, 18)}"
        for i in range(600)
    ]
    texts += [f"{text} signed" for text in texts[:20]]
    assert run_near_deduplication(
        documents(spark, texts), leaf_size=20, block_rows=25
    ) == brute_force_components(texts)
    # Comparing all block pairs would replicate every text 25 times.
    assert len(texts) < sum(seated) < 4 * len(texts)


def test_additional_centres_reduce_comparisons_for_similar_clusters(spark, seated):
    template = make_numbered_words("form", 0, 86)
    texts = [
        f"{template} {make_numbered_words(f'v{i % 3}w', 0, 15)} d{i}"
        for i in range(900)
    ]
    # This is the only text that connects two of the clusters.
    texts += [
        f"{template} {make_numbered_words('v0w', 0, 15)} {make_numbered_words('v1w', 0, 15)}"
    ]
    docs_df = documents(spark, texts)
    expected = brute_force_components(texts)
    replication_factors = []
    assert {component for _, component, _ in expected.values()} == {0, 2}
    for extra_centres in (0, 3):
        seated.clear()
        assert (
            run_near_deduplication(
                docs_df, leaf_size=20, block_rows=25, further_centres=extra_centres
            )
            == expected
        )
        replication_factors.append(sum(seated) / len(texts))
    assert replication_factors[1] < 4 < replication_factors[0]


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_text(300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    texts += [
        long_text,
        f"a new start {long_text}",
        f"{long_text[:1_000_000]} {generate_text(150_000, 1)}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "id", "kept", "signature", "row"
    )
    assert run_near_deduplication(docs_df) == brute_force_components(texts)


def test_handles_null_ids_and_duplicate_rows(spark):
    text = generate_text(50)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (4, "other"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "id", "copy"
    )
    assert Counter(
        rows_of(near_duplicate_groups(docs_df), "doc_id", "component_id", "kept")
    ) == {
        (None, None, True): 1,
        (3, 3, True): 2,
        (4, 3, False): 2,
        (5, 5, True): 1,
    }
    expected = [(None, text), (3, text), (5, None)]
    actual = Counter(rows_of(drop_near_duplicates(docs_df)))
    assert actual == Counter((*row, "clutter", "clutter") for row in expected)


def test_empty_input_produces_no_groups(spark):
    assert run_near_deduplication(documents(spark, [])) == {}
