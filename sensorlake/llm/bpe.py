"""Byte-level BPE encoding by merge replay, and decoding.

Each task processes its partition several megabytes at a time and stores the distinct pre-tokens as
one linked list of symbols. An inverted index maps each mergeable pair to its positions. The merges
are then replayed in rank order, each vectorized over all of its positions, and only the pairs
adjacent to a merge are looked up again. No shuffle is required.
"""

import heapq
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import MEBIBYTE, RaggedArray, iter_chunks, map_texts
from sensorlake.llm.columns import ColumnNamespace
from sensorlake.llm.vocabulary import (
    NO_MERGE,
    MergeTable,
    Vocabulary,
    select_non_overlapping,
)

_REPLAY_BYTES = 8 * MEBIBYTE
_DECODE_CHUNK_IDS = 2**20


def encode(
    documents_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text.

    Null or empty text produces an empty array. All rows, including duplicates, and all other
    columns are preserved; an existing ``ids`` column is replaced.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts, replay_merges).to_arrow()

    return documents_df.withColumn(
        "ids", map_texts(encode_chunk, text_col, "array<int>", _REPLAY_BYTES)
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the tokens' bytes. A slice of ids may end mid-character.

    The result is null if the array is null or contains a null or unknown id. All rows and other
    columns are preserved; an existing ``decoded`` column is replaced.
    """
    token_bytes = vocabulary.token_bytes

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in iter_chunks(
                batch, batch.value_lengths().fill_null(0), _DECODE_CHUNK_IDS
            ):
                yield _decode(id_lists, token_bytes)

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")(ids_col)
    )


def encode_and_decode(
    documents_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, replay_merges).to_arrow()
        decoded = _decode(ids, vocabulary.token_bytes)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    round_trip_col = map_texts(
        round_trip, text_col, "ids array<int>, decoded binary", _REPLAY_BYTES
    )
    namespace = ColumnNamespace(documents_df, both=round_trip_col)
    return namespace.result(
        namespace.rows, ids=F.col("both.ids"), decoded=F.col("both.decoded")
    )


def _decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_vocabulary, ids, None))
    offsets = np.append(0, id_lists.value_lengths().fill_null(0)).cumsum(dtype=np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


class _PairIndex:
    """Inverted index from merge rank to the positions of that pair. Entries may be stale."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort()
        positions = positions[order]
        ranks = np.append(ranks[order], NO_MERGE)
        ends = np.flatnonzero(ranks[:-1] != ranks[1:])
        start = 0
        for rank, end in zip(ranks[ends].tolist(), (ends + 1).tolist()):
            if rank not in self._places:
                heapq.heappush(self._ranks, rank)
            self._places.setdefault(rank, []).append(positions[start:end])
            start = end

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._places.pop(rank))


def replay_merges(words: RaggedArray, merges: MergeTable) -> RaggedArray:
    """Apply BPE merges as if repeatedly merging each word's lowest-ranked, leftmost pair."""
    sentinel = len(words.values)
    symbols = np.append(words.values, np.int32(NO_MERGE))
    word_ids = words.rows
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[words.offsets[1:] - 1] = prev_pos[words.offsets[:-1]] = next_pos[
        sentinel
    ] = sentinel
    is_active = np.ones(sentinel, bool)
    pair_ranks = merges.rank_of(symbols, symbols[next_pos])
    index = _PairIndex()
    index.add(np.arange(sentinel + 1), pair_ranks)

    while index:
        rank, positions = index.pop_lowest()
        positions = np.sort(positions[pair_ranks[positions] == rank])
        if not len(positions):
            continue
        if (overlaps := positions[1:] == next_pos[positions[:-1]]).any():
            positions = positions[select_non_overlapping(np.append(False, overlaps))]
        token = merges.token_of_rank[rank]
        removed_pos = next_pos[positions]
        right_pos = next_pos[removed_pos]
        left_symbols = symbols[prev_pos[positions]]
        left_symbols[1:][positions[1:] == right_pos[:-1]] = token
        left_ranks = merges.rank_of(left_symbols, token)
        right_ranks = merges.rank_of(token, symbols[right_pos])

        # In an edited vocabulary a merge can create a lower-ranked pair, which takes priority over
        # the word's later positions. Requeue those, along with the positions that they overlap.
        if (has_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
            merge_mask = _mask_through_first_marked(has_lower_rank, word_ids[positions])
            deferred = np.append(positions[~merge_mask], removed_pos[~merge_mask])
            deferred = deferred[pair_ranks[deferred] == rank]
            index.add(deferred, pair_ranks[deferred])
            positions = positions[merge_mask]
            removed_pos = removed_pos[merge_mask]
            right_pos = right_pos[merge_mask]
            left_ranks = left_ranks[merge_mask]
            right_ranks = right_ranks[merge_mask]

        symbols[positions], next_pos[positions], prev_pos[right_pos] = (
            token,
            right_pos,
            positions,
        )
        is_active[removed_pos], pair_ranks[removed_pos] = False, NO_MERGE
        left_pos = prev_pos[positions]
        pair_ranks[positions] = right_ranks
        pair_ranks[left_pos] = left_ranks
        index.add(
            np.concatenate((left_pos, positions)),
            np.concatenate((left_ranks, right_ranks)),
        )

    return RaggedArray(symbols[:sentinel], words.offsets).where(is_active)


def _mask_through_first_marked(marked: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask selecting each word's positions up to and including its first marked one."""
    marked_before = np.cumsum(marked) - marked
    return marked_before == marked_before[word_ids.searchsorted(word_ids)]
