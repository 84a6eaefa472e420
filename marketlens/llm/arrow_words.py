"""Split texts into words with Arrow kernels, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``most_bytes`` of text, or of a single longer text."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = (upto[start - 1] if start else 0) + most_bytes
            stop = max(start + 1, int(np.searchsorted(upto, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """The words of some texts, in order: each as an index into the distinct ones."""

    distinct: pa.Array
    ids: np.ndarray
    text: np.ndarray  # which text each word is from


def split_words(texts: pa.Array, separators: str) -> Words:
    """Lower-case A to Z only and split at runs of ``separators``, a character class; null has no words."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), f"{separators}+")
    words, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.not_equal(words, "")  # a separator at an end of a text leaves an empty part there
    encoded = pc.dictionary_encode(words.filter(filled))
    return Words(encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), text.filter(filled).to_numpy().astype(np.int64))
