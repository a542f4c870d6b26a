"""Tokenize documents and split the token ids into chunks that fit a context window."""

from __future__ import annotations

import os
import re
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from duesbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_bytes,
    unpack_bytes,
)
from duesbook.llm.texts import split_words, text_slices

# Storage dtype for token ids in the binary ``ids`` column.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 200
_PROBE_TEXT = (
    "It's  A test.\n\tWords, 12.5; and?! marks:\r\nÉcole d'Été (x), a.b,c ... "
)


def encode_chunks(
    documents: DataFrame,
    tokenizer_file: str,
    window_size: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of up to ``window_size`` tokens.

    The tokenizer is loaded from a ``tokenizers`` file. Returns one row per chunk: ``doc_id``,
    ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed little-endian uint32). Null or empty
    text produces one chunk containing only ``end_id``. All rows are encoded, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches):
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id)
                doc_lengths = np.diff(offsets) + 1
                chunk_offsets = lengths_to_offsets(-(-doc_lengths // window_size))
                doc_idx = offsets_to_row_indices(chunk_offsets)
                starts = (
                    np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
                ) * window_size
                lengths = np.minimum(doc_lengths[doc_idx] - starts, window_size)
                chunks = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": pack_bytes(ids, lengths_to_offsets(lengths)),
                }
                yield pa.record_batch(chunks)

    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(encode_batches, schema)


class Encoder:
    """Tokenizer wrapper that encodes text without adding special tokens, truncating or padding.

    A tokenizer that uses an end-of-word suffix, ignores case and discards whitespace encodes each
    word independently. In that case each distinct word is encoded once and cached, which is several
    times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_pattern = "|".join(
            re.escape(token.content.lower()) for token in added_tokens
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocab = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [vocab[token] for token in vocab if token.endswith(suffix)]
            ] = True
            probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
            self.by_word = [probe_ids.tobytes()] == self._encode_each(
                [_PROBE_TEXT.encode()]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        texts = texts.fill_null("")
        if self.by_word:
            return self._encode_by_word(texts)
        encoded = self._encode_each(texts.cast(pa.binary()).to_pylist())
        data, offsets = unpack_bytes(pa.array(encoded, pa.large_binary()))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        texts = [text.decode(errors="replace") for text in texts]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encoded]

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = split_words(self._fewer_spellings(texts))
        unique_words = words.spellings()
        alpha_words, other_words = [], []
        for word in unique_words:
            if word not in self._known:
                (
                    alpha_words
                    if word.decode(errors="replace").isalpha()
                    else other_words
                ).append(word)
        for uncached, encode in (
            (alpha_words, self._encode_joined),
            (other_words, self._encode_each),
        ):
            for batch in batched(uncached, _WORDS_PER_CALL):
                encoded = encode(batch)
                self._known.update(zip(batch, encoded))
                self._known_bytes += (
                    sum(map(len, [*batch, *encoded])) + len(batch) * _BYTES_PER_ENTRY
                )
        encoded = pa.array(
            list(map(self._known.__getitem__, unique_words)), pa.large_binary()
        )
        data, offsets = unpack_bytes(encoded.take(words.codes))
        return data.view(ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one string, or separately if the end-of-word and word counts differ."""
        [joined] = self._encode_each([b" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(joined, ID_TYPE)]) + 1
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return [
            joined[a:b]
            for a, b in pairwise([0, *(word_ends * ID_TYPE.itemsize).tolist()])
        ]

    def _fewer_spellings(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and separate periods and commas from the preceding word.

        Texts that contain an added token are left unchanged.
        """
        lowercased = pc.ascii_lower(texts)
        data, offsets = unpack_bytes(lowercased)
        is_punct = (data[1:] == ord(".")) | (data[1:] == ord(","))
        punct_idx = (
            np.flatnonzero(is_punct & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")))
            + 1
        )
        offsets = offsets + np.searchsorted(punct_idx, offsets)
        normalized = pack_bytes(np.insert(data, punct_idx, ord(" ")), offsets).view(
            pa.string()
        )
        if not self._added_pattern:
            return normalized
        return pc.if_else(
            pc.match_substring_regex(lowercased, self._added_pattern), texts, normalized
        )
