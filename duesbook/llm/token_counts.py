"""Count SentencePiece BPE tokens using merges vectorized across many words.

A batch of texts is split into pre-tokens, and the distinct ones are stored as one ragged array of
symbols. In every pass, each pre-token merges its lowest-ranked pair, the leftmost on a tie. The
remaining symbols are counted without building a list of tokens.
"""

from __future__ import annotations

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from duesbook.llm.arrays import lengths_to_offsets, pack_bytes, row_sums, unpack_bytes
from duesbook.llm.texts import map_text_batches

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
# Vectorized merging takes one pass per merge, so longer segments use a heap, with the same result.
_MAX_VECTORIZED_LENGTH = 128
_NO_RANK = 2**30
_PROBE_TEXTS = ["", " two  words\n", "\U0010fffd\U0010fffd"]


def token_count(text: Column | str, model_file: str) -> Column:
    """Return the ``sentencepiece`` token count of the full text, excluding BOS and EOS tokens.

    Strings like ``<s>`` are treated as plain text. A null or empty text has 0 tokens. Each row is
    counted independently, regardless of its length and other columns.

    Raises:
        ValueError: if the model is not plain BPE with byte fallback, or its pieces cross word
            boundaries.
    """
    counter = TokenCounter(Path(model_file).read_bytes())
    return map_text_batches(text, "long", lambda: counter.count)


class TokenCounter:
    """Counts tokens using BPE merge lookup tables whose size is bounded by the vocabulary."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(symbol).replace(_SPACE_MARK, " "): symbol
            for symbol in range(len(model))
            if not any(check(symbol) for check in reserved_checks)
        }
        self._unknown = len(model)
        self._base = len(model) + 1

        # The last entry of each table is the default for missing keys, which pandas reports as -1.
        char_symbols = {
            ord(piece): symbol for piece, symbol in vocab.items() if len(piece) == 1
        }
        self._letters = pd.Index(list(char_symbols))
        self._letter_symbols = np.array([*char_symbols.values(), self._unknown])
        merges = {
            vocab[piece[:split]] * self._base + vocab[piece[split:]]: symbol
            for piece, symbol in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()))
        costs = [-model.get_score(symbol) for symbol in merges.values()]
        self._ranks = np.append(np.unique(costs, return_inverse=True)[1], _NO_RANK)
        bigrams = {ord(a) << 21 | ord(b) for piece in vocab for a, b in pairwise(piece)}
        self._adjacent = pd.Index(sorted(bigrams))

        probes = [*_PROBE_TEXTS, *vocab]
        if self.count(pa.array(probes)).to_pylist() != [
            len(model.encode(p)) for p in probes
        ]:
            raise ValueError(
                "Only BPE models with byte fallback and pieces within words will do"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        space_mark = _SPACE_MARK.encode()
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [
            self._model.normalize(text).replace(space_mark, b" ") if text else b""
            for text in raw
        ]
        data, text_offsets = unpack_bytes(pa.array(normalized, pa.large_binary()))

        # A pre-token is a word with its leading spaces.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pack_bytes(data, offsets).dictionary_encode()
        counts = self._count_distinct(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return pa.array(row_sums(counts, np.searchsorted(offsets, text_offsets)))

    def _count_distinct(self, pre_tokens: pa.Array) -> np.ndarray:
        data, byte_offsets = unpack_bytes(pre_tokens)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        offsets = np.searchsorted(char_offsets, byte_offsets)
        symbols = self._letter_symbols[self._letters.get_indexer(code_points)]
        # An out-of-vocabulary character never merges and falls back to one token per byte.
        extra_byte_tokens = (symbols == self._unknown) * (np.diff(char_offsets) - 1)

        # Split into segments at bigrams that occur in no piece, since no merge can cross them.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._adjacent.get_indexer(code_points[:-1] << 21 | code_points[1:]) < 0
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(segment_offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        token_counts = np.empty(len(lengths), np.int64)
        token_counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            token_counts[i] = self._merge_by_heap(
                symbols[segment_offsets[i] : segment_offsets[i + 1]].tolist()
            )
        merged_counts = row_sums(
            token_counts, np.searchsorted(segment_offsets, offsets)
        )
        return merged_counts + row_sums(extra_byte_tokens, offsets)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each segment's symbol count after merging. Each pass drops finished segments."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            pairs = self._pairs.get_indexer(symbols * self._base + np.roll(symbols, -1))
            pairs[offsets[1:] - 1] = -1
            ranked = self._ranks[pairs] << 32 | np.arange(len(symbols))
            best = np.minimum.reduceat(ranked, offsets[:-1])
            can_merge = best >> 32 < _NO_RANK
            positions = best[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[pairs[positions]]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[can_merge] - 1
            active = active[can_merge]
            token_counts[active] = lengths
        return token_counts

    def _merge_by_heap(self, symbols: list[int]) -> int:
        """Return the symbol count of one long segment after merging."""
        num_tokens, heap = len(symbols), []
        symbols = [self._unknown, *symbols, self._unknown]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def pair_at(pos: int) -> int:
            return symbols[pos] * self._base + symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if (pair := pair_at(pos)) in self._pairs:
                merge_index = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap, (self._ranks.item(merge_index), pos, pair, merge_index)
                )

        for pos in range(1, num_tokens):
            push_candidate(pos)
        while heap:
            _, pos, pair, merge_index = heapq.heappop(heap)
            if pair == pair_at(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = (
                    self._merged.item(merge_index),
                    self._unknown,
                )
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                num_tokens -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return num_tokens
