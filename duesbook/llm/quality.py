"""Score document quality with a k-nearest-neighbours vote over labelled documents.

Each text is represented as a bag of terms from four feature groups: words, word shapes, word
lengths, and the distance between repeats of a word. The last three generalize across languages and
topics, and detect all-caps text, symbols, keyword lists and repetition. A truncated SVD of the
labelled documents' term matrix (latent semantic analysis) projects the terms to a low-dimensional
embedding.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from duesbook.llm.arrays import offsets_to_row_indices, pack_rows, unpack_bytes
from duesbook.llm.texts import TokenizedTexts, map_text_batches, split_words

# Character classes that define a word's shape. Any other byte is treated as a lowercase letter.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
)
_WORD_BUCKETS = 1024
_SHAPES = 32 * 5
_LENGTHS = 8
_GAPS = 8
_NUM_TERMS = _WORD_BUCKETS + _SHAPES + _LENGTHS + _GAPS
_TERM_DTYPE = np.float16

# Maximum number of cells in one block of the cosine similarity matrix.
_BLOCK_CELLS = 1 << 20
# Tolerance for rounding errors, which must not affect neighbour selection.
_EPSILON = 1e-9


class QualityModel(NamedTuple):
    """The latent space projection, with the embeddings and labels of the training examples."""

    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, texts: pa.Array, voters: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        terms = term_vectors(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 1.0)
        if not len(self.labels):
            return scores
        embeddings = _l2_normalize((terms - self.centre) @ self.axes) * terms.any(
            axis=1, keepdims=True
        )
        kth_index = max(len(self.labels) - voters, 0)
        block_rows = max(_BLOCK_CELLS // len(self.labels), 1)
        for start in range(0, len(texts), block_rows):
            block = slice(start, start + block_rows)
            similarities = embeddings[block] @ self.examples.T
            cutoff = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
            rows, neighbours = np.nonzero(
                similarities > np.maximum(cutoff - _EPSILON, _EPSILON)
            )
            weights = similarities[rows, neighbours]
            weighted_sums = np.bincount(
                rows, weights * self.labels[neighbours], len(similarities)
            )
            total_weights = np.bincount(rows, weights, len(similarities))
            np.divide(
                weighted_sums, total_weights, out=scores[block], where=total_weights > 0
            )
        return scores.round(9)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 32,
) -> QualityModel:
    """Fit the latent space to labelled documents and compute their embeddings.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Multiple
    labels for one id are averaged. If multiple texts share an id, only one is used.

    Args:
        max_examples: maximum number of labelled documents to train on, sampled by id hash. Bounds
            the data collected (2.4 kB each) and broadcast (8 bytes per dimension each).
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled_labels = (
        labels.filter(col(label_column).isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(avg(label_column).alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    packed_terms = map_text_batches("text", "binary", lambda: _pack_term_vectors)
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", packed_terms.alias("terms"))
        .groupBy("id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
    )
    order = np.argsort(examples["id"].to_numpy())
    terms = np.empty((len(order), _NUM_TERMS), np.float32)
    for row, example_index in enumerate(order):
        terms[row] = np.frombuffer(
            examples["terms"][example_index].as_py(), _TERM_DTYPE
        )
    mean = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
    terms -= mean
    axes = _top_singular_vectors(terms, dimensions)
    embeddings = _l2_normalize((terms @ axes).astype(np.float64))
    return QualityModel(mean, axes, embeddings, examples["label"].to_numpy()[order])


def quality_score(
    spark: SparkSession,
    model: QualityModel,
    text: Column | str = "text",
    voters: int = 7,
) -> Column:
    """Return a quality score from 0 to 1, computed from the full text and no other column.

    The ``voters`` nearest examples vote, weighted by cosine similarity if it is positive. Examples
    tied with the last neighbour are included. A null or blank text, or one that is similar to no
    example, gets the mean label. If the model has no examples every text scores 1, so that nothing
    is rejected without evidence.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def make_scorer():
        local_model = QualityModel(*broadcast_model.value)
        return lambda texts: pa.array(local_model.score(texts, voters))

    return map_text_batches(text, "double", make_scorer)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of relative term frequencies, weighting feature groups equally."""
    words = split_words(texts)
    text_indices = offsets_to_row_indices(words.offsets)
    shapes, lengths = _word_shapes_and_lengths(words)
    feature_groups = (
        ((words.hashes() % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS),
        (shapes[words.codes], _SHAPES),
        (np.minimum((lengths - 1) // 3, _LENGTHS - 1)[words.codes], _LENGTHS),
        (_repeat_distances(words.codes, text_indices), _GAPS),
    )
    counts = [
        np.bincount(text_indices * width + terms, minlength=len(texts) * width).reshape(
            -1, width
        )
        for terms, width in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(np.diff(words.offsets), 1)[:, None])


def _pack_term_vectors(texts: pa.Array) -> pa.Array:
    return pack_rows(term_vectors(texts).astype(_TERM_DTYPE))


def _top_singular_vectors(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors by subspace iteration with a fixed random seed."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, singular_values, vt = np.linalg.svd(terms @ basis, full_matrices=False)
    return basis @ vt[singular_values > 1e-3][:dimensions].T


def _word_shapes_and_lengths(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the shape and byte length of each distinct word.

    A shape encodes the character classes in the word and the class of its last character.
    """
    class_by_byte = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHAR_CLASSES, start=1):
        class_by_byte[list(characters)] = class_id
    data, offsets = unpack_bytes(words.distinct)
    class_ids = class_by_byte[data]
    class_masks = np.bitwise_or.reduceat(1 << class_ids, offsets[:-1])
    return class_ids[offsets[1:] - 1] * 32 + class_masks, np.diff(offsets)


def _repeat_distances(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in its text.

    The result is 0 if there is no previous occurrence nearby.
    """
    positions = (
        np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    )
    previous, current = positions[:-1], positions[1:]
    is_repeat = (codes[previous] == codes[current]) & (
        text_indices[previous] == text_indices[current]
    )
    gaps = np.zeros(len(codes), np.int64)
    gaps[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[1]
    return np.where(gaps < _GAPS, gaps, 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
