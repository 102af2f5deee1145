"""Tests for splitting documents into pieces, planning layouts and packing sequences."""

import math
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from sensorlake.llm.packing_plan import plan_layouts
from sensorlake.llm.vocabulary import resolve_tokenizer_path
from tests.brute_force import group_by
from tests.building import collect_records, values
from tests.llm.corpus import create_documents_df


def plan_packed_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    layouts = plan_layouts(Counter(lengths), capacity)
    sequences = [
        sorted(layout.pieces.elements())
        for layout in layouts
        for _ in range(layout.sequences)
    ]
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)
    return sorted(sequences)


def test_prefers_exact_fill_over_best_fit():
    assert plan_packed_sequences([50, 40, 30, 30, 25, 25], 100) == [
        [25, 25, 50],
        [30, 30, 40],
    ]
    assert plan_packed_sequences([55, 15, 15, 15, 60, 20, 20], 100) == [
        [15, 15, 15, 55],
        [20, 20, 60],
    ]


def test_falls_back_to_best_fit_without_exact_fill():
    assert plan_packed_sequences([70, 62, 29, 35], 100) == [[29, 70], [35, 62]]


@pytest.mark.parametrize("seed", range(40))
def test_finds_exact_fill_for_longest_piece_with_up_to_three_others(seed):
    rng = Random(seed)
    longest, *others = sorted(
        rng.choices(range(1, 30), k=rng.randint(1, 9)), reverse=True
    )
    subset_sums = {
        sum(subset) for size in range(4) for subset in combinations(others, size)
    }
    full_sequences = [
        sequence
        for sequence in plan_packed_sequences([longest, *others], 40)
        if sum(sequence) == 40
    ]
    assert 40 - longest not in subset_sums or any(
        longest in sequence for sequence in full_sequences
    )


@pytest.mark.parametrize("median", [5, 60, 700])
def test_sequence_count_is_near_lower_bound_for_typical_lengths(median):
    rng = Random(median)
    lengths = [
        int(rng.lognormvariate(math.log(median), 1)) % 2048 + 1 for _ in range(5000)
    ]
    assert (
        len(plan_packed_sequences(lengths, 2048))
        <= math.ceil(sum(lengths) / 2048) * 1.002 + 1
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // (100 + length) for length in range(1, 2049)}
    layouts = plan_layouts(histogram, 2048)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(layouts) < 3 * 2048
        and sum(layout.sequences for layout in layouts) < total_tokens / 2047
    )


def test_sequences_contain_every_document_token_exactly_once(spark, texts, byte_level):
    capacity = 64
    corpus = [*texts, " a" * 63, " a" * 64, " a" * 127]
    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, corpus), byte_level, capacity=capacity
        ),
        capacity,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    pieces = collect_records(packed_df.drop("ids").orderBy("piece"))
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == capacity
    assert sum(map(len, sequences.values())) == sum(piece["length"] for piece in pieces)

    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    pieces_by_doc = group_by(pieces, lambda piece: piece["doc_id"])
    for doc_id, text in enumerate(corpus):
        token_ids = []
        for piece_index, piece in enumerate(pieces_by_doc[doc_id]):
            piece_token_ids = sequences[piece["sequence_id"]][piece["offset"] :][
                : piece["length"]
            ]
            assert (piece["piece"], piece["start"]) == (piece_index, len(token_ids))
            assert piece["ids_crc32"] == zlib.crc32(np.array(piece_token_ids, "<u4"))
            assert piece_index == 0 or len(piece_token_ids) == capacity
            token_ids += piece_token_ids
        assert token_ids == [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_packing_skewed_lengths_and_duplicates_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "nullif(id % 2900, 7) AS doc_id",
        "0 AS piece",
        "if(id % 4 = 0, 7, 1) AS length",
        "5 rank",
    )
    placements = values(
        pack_pieces(pieces_df, 10), "sequence_id", "offset", "length", "doc_id", "rank"
    )
    assert [row[1:3] for row in placements] == [(0, 7), (7, 1), (8, 1), (9, 1)] * 750
    repacked_df = pack_pieces(pieces_df.repartition(3), 10)
    assert (
        values(repacked_df, "sequence_id", "offset", "length", "doc_id", "rank")
        == placements
    )


@pytest.mark.parametrize("length", ["NULL", "0", "11"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length"), 10
        )
