"""Bags (multisets) of word shingles, with BagMinHash signatures and exact intersection sizes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import (
    RaggedArray,
    hash_strings,
    mix64,
    random_bits,
    split_words,
)

# The shingle hash and text index are packed into 64 bits, so that one sort groups by both.
_HASH_BITS = 48
_TEXT_BITS = 64 - _HASH_BITS

_MATRIX_CELLS = 2**22


class ShingleBags(NamedTuple):
    """Each text's distinct shingle hashes and their occurrence counts."""

    shingles: RaggedArray
    weights: np.ndarray

    @staticmethod
    def of(texts: pa.Array, width: int) -> ShingleBags:
        """Build shingles of ``width`` lowercased words. A shorter text becomes a single shingle."""
        if len(texts) >= 2**_TEXT_BITS:
            raise ValueError("too many texts at once")
        words, word_ids = split_words(texts, lower=True)
        word_hashes = hash_strings(words)[word_ids.values]
        text_ids = word_ids.rows
        remaining = word_ids.offsets[1:][text_ids] - np.arange(
            len(text_ids), dtype=np.int32
        )
        hashes = word_hashes.copy()
        for shift in range(1, width):
            hashes = mix64(hashes)
            hashes[:-shift] += word_hashes[shift:] * (remaining[:-shift] > shift)
        is_valid = remaining >= width
        is_valid[word_ids.offsets[:-1]] = True

        keys = text_ids.astype(np.uint64) << _HASH_BITS | hashes >> _TEXT_BITS
        keys, weights = np.unique(keys[is_valid], return_counts=True)
        offsets = keys.searchsorted(
            np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS
        )
        return ShingleBags(RaggedArray(keys & 2**_HASH_BITS - 1, offsets), weights)

    @property
    def sizes(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.shingles.offsets[:-1])

    def as_sets(self) -> RaggedArray:
        """Convert bags to sets with a hash per shingle occurrence, keeping intersection sizes."""
        occurrences = RaggedArray.of_lengths(
            np.repeat(self.shingles.values, self.weights), self.weights
        )
        elements = random_bits(occurrences.values, occurrences.places) >> _TEXT_BITS
        return RaggedArray.of_lengths(elements, self.sizes)


def bag_min_hash(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a signature per bag. A register's collision probability is the weighted Jaccard.

    Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). The weight
    axis is split into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. For each range that its
    weight reaches, a shingle runs a Poisson process whose rate is the range's width. Each point is
    assigned a weight level by random bisection of the range, and is accepted if the shingle's
    weight reaches that level. It is then mapped to one register, which keeps the minimum arrival
    time. A process stops once its time exceeds its bag's maximum register value, which for all but
    short texts is after its first point.
    """
    range_counts = np.frexp(bags.weights - 1)[1] + 1
    processes = RaggedArray.of_lengths(
        np.repeat(np.arange(len(range_counts)), range_counts), range_counts
    )
    shingle_ids = processes.values
    range_ids = processes.places
    lower_bounds = 1 << range_ids >> 1
    seeds = random_bits(bags.shingles.values[shingle_ids], range_ids)
    bag_ids = bags.shingles.rows[shingle_ids]
    width = np.maximum(lower_bounds, 1)
    levels = bags.weights[shingle_ids] - lower_bounds
    elapsed = np.zeros(len(seeds))

    registers = np.full((len(bags.shingles.offsets) - 1, size), np.inf)
    num_drawn = 0
    while len(seeds):
        points = np.arange(num_drawn, num_drawn + 1 + num_drawn // 2)[:, None]
        bits = random_bits(seeds, points)
        wait_times = -np.log(((bits >> 16).view(np.int64) + 0.5) * 2.0**-48) / width
        times = elapsed + wait_times.cumsum(axis=0)
        register_ids = (bits & 0xFFFF).view(np.int64) * size >> 16
        accepted = mix64(bits).view(np.int64) & width - 1 < levels
        np.minimum.at(
            registers.ravel(),
            (bag_ids * size + register_ids)[accepted],
            times[accepted],
        )

        active = np.flatnonzero(times[-1] < registers.max(axis=1)[bag_ids])
        seeds = seeds[active]
        bag_ids = bag_ids[active]
        width = width[active]
        levels = levels[active]
        elapsed = times[-1, active]
        num_drawn = num_drawn + len(points)
    # Round to float32 to drop the low-order bits, where logarithms may differ across machines.
    return registers.astype(np.float32).view(np.uint32)


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful.

    Rare elements are counted pair by pair, and common ones with a matrix product.
    """
    num_sets = len(sets.offsets) - 1
    keys = np.sort(sets.values << _TEXT_BITS | sets.rows.astype(np.uint64))
    set_ids = (keys & 2**_TEXT_BITS - 1).astype(np.int32)
    starts = np.flatnonzero((keys[1:] ^ keys[:-1]) >> _TEXT_BITS) + 1
    inverted_index = RaggedArray(set_ids, np.concatenate(([0], starts, [len(keys)])))
    frequencies = inverted_index.lengths
    intersections = np.zeros((num_sets, num_sets), np.int32)
    is_common = frequencies > max(1, num_sets // 32)

    positions = np.flatnonzero(np.repeat(~is_common & (frequencies > 1), frequencies))
    ends = inverted_index.offsets[
        inverted_index.offsets.searchsorted(positions, "right")
    ]
    shift = 1
    while (has_pair := positions + shift < ends).any():
        positions = positions[has_pair]
        ends = ends[has_pair]
        cells = (
            set_ids[positions].astype(np.int64) * num_sets + set_ids[positions + shift]
        )
        np.add.at(intersections.ravel(), cells, np.int32(1))
        shift += 1
    intersections = intersections + intersections.T

    common_elements = np.flatnonzero(is_common)
    chunk_size = _MATRIX_CELLS // num_sets
    for start in range(0, len(common_elements), chunk_size):
        elements = common_elements[start : start + chunk_size]
        postings = RaggedArray(elements, np.arange(len(elements) + 1)).expand(
            inverted_index
        )
        incidence = np.zeros((len(elements), num_sets), np.float32)
        incidence[postings.rows, postings.values] = 1
        intersections += (incidence.T @ incidence).astype(np.int32)
    return intersections
