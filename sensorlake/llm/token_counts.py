"""Exact token counts using vectorized BPE merging.

The distinct pre-tokens in a chunk of texts form the rows of a ragged array. Each iteration merges
the lowest-ranked pair of every row at once and drops finished rows. A text's token count is the
total number of symbols remaining in its pre-tokens. No shuffle is required.

A row needs one iteration per distinct pair, so pre-tokens are split into separate rows at boundaries
that no merge can cross. This leaves the tokens unchanged and prevents a very long pre-token from
stalling its task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.arrays import MEBIBYTE, RaggedArray, map_texts
from sensorlake.llm.vocabulary import (
    NO_MERGE,
    Merger,
    MergeTable,
    Vocabulary,
    select_non_overlapping,
)

CHUNK_BYTES = 8 * MEBIBYTE


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without extra tokens or truncation.

    A null or empty text has 0 tokens. All rows, including duplicates, and other columns are
    preserved; an existing ``n_tokens`` column is overwritten.
    """
    merger = make_vectorized_merger(vocabulary.merges)

    def count_chunk(texts: pa.Array) -> pa.Array:
        pre_tokens, pre_token_indices = vocabulary.pre_tokenize(texts)
        merged_lengths = merger(
            vocabulary.first_symbols(pre_tokens), vocabulary.merges
        ).lengths
        return pa.array(pre_token_indices.totals(merged_lengths).astype(np.int64))

    return documents.withColumn(
        "n_tokens", map_texts(count_chunk, text_col, "long", CHUNK_BYTES)
    )


def make_vectorized_merger(merges: MergeTable) -> Merger:
    """Create a vectorized BPE merger.

    If the merge order allows it, each iteration merges all occurrences of a row's lowest-ranked
    pair instead of only the first.
    """
    return partial(_merge_vectorized, all_places=merges.in_training_order())


def _merge_vectorized(
    words: RaggedArray, merges: MergeTable, all_places: bool
) -> RaggedArray:
    symbols = words.values.copy()
    keep_mask = np.ones(len(words.values), bool)
    # For each symbol of an unfinished word, track its position in ``symbols``, its word id, and the
    # rank of the pair it starts.
    positions = np.arange(len(symbols), dtype=np.int32)
    word_ids = words.rows.copy()
    word_ids[1:] += np.cumsum(~merges.can_join(symbols), dtype=word_ids.dtype)
    ranks = np.empty(len(symbols), np.int32)
    stale_idx = np.arange(len(symbols))

    while len(positions):
        is_last = np.append(word_ids[1:] != word_ids[:-1], True)
        ranks[stale_idx] = NO_MERGE
        stale_idx = stale_idx[~is_last[stale_idx]]
        ranks[stale_idx] = merges.rank_of(
            symbols[positions[stale_idx]], symbols[positions[stale_idx + 1]]
        )

        word_offsets = np.append(0, np.flatnonzero(is_last) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
        )
        is_active = min_ranks != NO_MERGE
        merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
        if all_places:
            merge_idx = merge_idx[
                select_non_overlapping(np.diff(merge_idx, prepend=-2) == 1)
            ]
        else:
            merge_idx = merge_idx[np.diff(word_ids[merge_idx], prepend=-1) != 0]

        symbols[positions[merge_idx]] = merges.token_of_rank[ranks[merge_idx]]
        keep_mask[positions[merge_idx + 1]] = is_active[merge_idx + 1] = False
        is_stale = np.zeros(len(positions), bool)
        is_stale[merge_idx] = is_stale[merge_idx - 1] = True
        active_idx = np.flatnonzero(is_active)
        positions = positions[active_idx]
        word_ids = word_ids[active_idx]
        ranks = ranks[active_idx]
        stale_idx = np.flatnonzero(is_stale[active_idx])

    return RaggedArray(symbols, words.offsets).where(keep_mask)
