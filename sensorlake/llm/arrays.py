"""Ragged array, hashing and word-splitting utilities for the operators' NumPy code."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.columns import text_or_empty

MEBIBYTE = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Per-row overhead added to the text size, so that chunks of short texts are bounded too.
_ROW_BYTES = 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: np.ndarray | list[int]) -> RaggedArray:
        return RaggedArray(values, counts_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value in its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], counts_to_offsets(mask)[self.offsets])

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the contents of the ``lookup`` row at that index."""
        gathered = lookup.to_arrow().take(self.values)
        return RaggedArray(
            gathered.values.to_numpy(), gathered.offsets.to_numpy()[self.offsets]
        )

    def totals(self, lookup: np.ndarray) -> np.ndarray:
        """Return the sum of ``lookup[value]`` over the values in each row."""
        return np.bincount(self.rows, lookup[self.values], len(self.offsets) - 1)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def as_byte_view(strings: pa.Array) -> RaggedArray:
    """Return a byte view of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers."""
    bits = bits ^ (bits >> 30)
    bits *= _SPLITMIX_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _SPLITMIX_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def random_bits(seeds: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return each seed's SplitMix64 output at ``index``, reproducibly across machines."""
    return mix64(
        seeds + (np.atleast_1d(index).astype(np.uint64) + 1) * _SPLITMIX_INCREMENT
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, lower: bool) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the distinct words and each text's word ids.

    A text without words gets one empty word, so that no row is empty.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words, word_ids = dictionary_encode(word_lists.flatten())
    if lower:
        words, lowercase_ids = dictionary_encode(pc.utf8_lower(words))
        word_ids = lowercase_ids[word_ids]
    return words, RaggedArray(word_ids, word_lists.offsets.to_numpy())


def iter_chunks(rows: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive, evenly sized slices that exceed the size ``limit`` by at most one row."""
    offsets = counts_to_offsets(sizes.to_numpy() + _ROW_BYTES)
    chunk_ids = offsets[:-1] * math.ceil(offsets[-1] / limit) // max(offsets[-1], 1)
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(rows.slice, starts, counts)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at 5 MB instead of the default 64 MB, unless the session sets a limit.

    An executor holds several copies of a batch off-heap and never releases that memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "5m")


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` to whole texts in an Arrow UDF, in chunks of about ``chunk_bytes``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for texts in batches:
            yield from map(
                func, iter_chunks(texts, pc.binary_length(texts), chunk_bytes)
            )
        pa.system_memory_pool().release_unused()

    limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(text_or_empty(text))
