"""Task-local word shingling, MinHash signatures and exact Jaccard clustering."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duesbook.llm.arrays import lengths_to_offsets, offsets_to_row_indices, pack_rows
from duesbook.llm.texts import split_words

# Number of two-byte MinHash values per signature.
SIGNATURE_SIZE = 128
SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A-Z is lowercased. A text shorter than ``width`` words is one shingle, and a text without words
    has none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero padding stops shingles from crossing text boundaries and extends short texts to full width.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sketch(texts: pa.Array, width: int, seed: int) -> pa.Array:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=SIGNATURE_SIZE, dtype=np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(sets), SIGNATURE_SIZE), np.uint16)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[sizes > 0, i] = np.minimum.reduceat(permuted, starts)
    fingerprints = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )
    fields = [pa.array(sizes), fingerprints, pack_rows(signatures)]
    return pa.StructArray.from_arrays(
        fields, ["n_shingles", "fingerprint", "signature"]
    )


def cluster_similar_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Cluster non-empty sets by exact pairwise Jaccard similarity.

    Returns the lowest set index in each set's connected component.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    # The Jaccard test i / (a + b - i) >= n / d, without division.
    required = threshold.numerator * (sizes[:, None] + sizes)
    adjacency = (
        _intersection_sizes(sets) * (threshold.numerator + threshold.denominator)
        >= required
    )

    clusters = np.arange(len(sets))
    unvisited = adjacency.sum(axis=1) > 1
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            clusters[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return clusters


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product over shared shingles."""
    sizes = [len(shingles) for shingles in sets]
    set_indices = offsets_to_row_indices(lengths_to_offsets(sizes))
    _, first_indices, shingles, counts = np.unique(
        np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True
    )
    # Order shingles by the first set that contains them, so that a batch usually spans few sets.
    shared = np.flatnonzero(counts[shingles] > 1)
    shared = shared[np.argsort(first_indices[shingles[shared]], kind="stable")]
    set_indices = set_indices[shared]
    columns = np.cumsum(np.diff(shingles[shared], prepend=-1) != 0) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.flatnonzero(np.diff(columns // _SHINGLE_BATCH_SIZE, prepend=-1))
    for start, stop in pairwise([*batch_starts, len(columns)]):
        batch_sets, rows = np.unique(set_indices[start:stop], return_inverse=True)
        incidence = np.zeros(
            (len(batch_sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows, columns[start:stop] - columns[start]] = 1
        overlaps[np.ix_(batch_sets, batch_sets)] += (incidence @ incidence.T).astype(
            np.int32
        )
    np.fill_diagonal(overlaps, sizes)
    return overlaps
