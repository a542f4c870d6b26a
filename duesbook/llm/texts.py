"""Task-local text batching and word tokenization."""

from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from duesbook.llm.arrays import lengths_to_offsets

# Intermediate arrays are tens of times larger than the input text, so Spark's batches are sliced.
_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 2048

TextFunction = Callable[[pa.Array], pa.Array]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into size-bounded slices of whole texts. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    text: Column | str, result_type: str, make_transform: Callable[[], TextFunction]
) -> Column:
    """Apply a batch function to a text column. ``make_transform`` creates it once per task."""

    @arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[text_slice]) for text_slice in text_slices(texts)]
            )

    return transform_batches(text)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        distinct_hashes = map(xxhash.xxh3_64_intdigest, self.spellings())
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace (space and control characters 9 to 13). A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[parts.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)
