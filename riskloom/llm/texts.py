"""Executor-side helpers for splitting Arrow text columns into size-bounded chunks and into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import segment_sums, slice_by_size

CHUNK_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 256


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, stored in order as indices into a vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    def where(self, vocab_mask: np.ndarray) -> "Words":
        """Return only the words whose vocabulary entry is selected by ``vocab_mask``."""
        if vocab_mask.all():
            return self
        word_mask = vocab_mask[self.codes]
        return Words(
            self.codes[word_mask],
            self.vocabulary,
            segment_sums(word_mask, self.per_text),
        )


def numbers(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def dictionary_encode_lists(string_lists: pa.ListArray) -> Words:
    """Dictionary-encode the strings in each list, dropping empty strings."""
    encoded = string_lists.flatten().dictionary_encode()
    codes = numbers(encoded.indices).astype(np.int64)
    lengths = numbers(string_lists.value_lengths()).astype(np.int64)
    return Words(codes, encoded.dictionary, lengths).where(
        numbers(pc.binary_length(encoded.dictionary)) > 0
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of at most about ``max_bytes`` bytes each. An oversized text gets its own slice."""
    sizes = numbers(pc.binary_length(texts).fill_null(0)) + _ROW_OVERHEAD_BYTES
    return slice_by_size(sizes, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each is small enough to process at once."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF, passing nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice].fill_null("")) for row_slice in text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_col)
