"""Test token counts against the SentencePiece reference implementation."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from duesbook.llm import jobs
from duesbook.llm.token_counts import TokenCounter, token_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_by_key


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_file(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def plain_count(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(model.encode(text or ""))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=st.lists(st.none() | st.text() | st.text(" ▁\n\rthein=-."), min_size=1))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, plain_count, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_count, texts)
    )


def test_vectorized_and_heap_merges_match_sentencepiece_across_run_lengths(
    counter, plain_count
):
    rng = random.Random(6)
    texts = [unit * size + "x" for unit in (" ", "=", "a", "th") for size in range(300)]
    texts += [
        "".join(rng.choices("etaoinshr", k=size)) for size in (127, 128, 129, 50_000)
    ]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(plain_count, texts))


def test_counts_match_sentencepiece_for_invalid_utf8(counter, plain_count):
    # Synthetic, deliberately malformed UTF-8.
    texts = [b"caf\xe9 au lait", b"\xff\xfe", b"cut \xe2\x96"]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(plain_count, texts))


def test_token_count_handles_edge_case_long_and_duplicate_texts(
    spark, model_file, plain_count
):
    texts = [*EDGE_CASE_TEXTS, generate_text(400_000), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens")
    counts_df = docs_df.withColumn("n_tokens", token_count("text", model_file))
    assert collect_by_key(counts_df, "doc_id", "n_tokens") == dict(
        enumerate(map(plain_count, texts))
    )
    assert documents(spark, []).select(token_count("text", model_file)).collect() == []


def test_counts_match_sentencepiece_for_sample_documents(
    spark, medium_dir, plain_count
):
    counts_df = jobs.token_counts(spark, medium_dir)
    assert collect_by_key(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == {
        doc_id: (len(text.encode()), plain_count(text), plain_count(text) > 4096)
        for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items()
    }
