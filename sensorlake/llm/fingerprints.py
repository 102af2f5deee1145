"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

Each text is treated as a bag of lowercase words weighted by term frequency. Every sample selects
one word and a quantized weight, using the gamma draws from Ioffe, "Improved Consistent Sampling,
Weighted Minhash and L1 Sketching" (2010). The probability that two texts match on a sample equals
their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum
weights. The draws are seeded by the word alone, so fingerprints are comparable across runs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    MEBIBYTE,
    hash_strings,
    dictionary_encode,
    map_texts,
    random_bits,
    split_words,
)

# Each sample is stored as a two-byte hash, so the collision probability is 1 in 65,536.
_SAMPLE_BYTES = 2
_CHUNK_BYTES = 4 * MEBIBYTE
_DRAW_VALUES = 2**16


def add_fingerprints(
    documents: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    samples: int = 64,
) -> DataFrame:
    """Add a binary fingerprint of each full text, using two bytes per sample.

    Texts with identical word counts get the same fingerprint. Null, empty and blank texts share one
    fingerprint that differs from all others. All rows, including duplicates, and all other columns
    are preserved. An existing ``output`` column is overwritten.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    fingerprint_chunk = partial(_compute_fingerprints, samples=samples)
    return documents.withColumn(
        output, map_texts(fingerprint_chunk, text, "binary", _CHUNK_BYTES)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of matching samples, or null if either input is null."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(_SAMPLE_BYTES))

    def count_matches(acc: Column, position: Column) -> Column:
        samples = [
            F.substring(fingerprint, position, _SAMPLE_BYTES)
            for fingerprint in (left, right)
        ]
        return acc + (samples[0] == samples[1]).cast("int")

    return (
        F.aggregate(positions, F.lit(0), count_matches) * _SAMPLE_BYTES / F.length(left)
    )


def _compute_fingerprints(texts: pa.Array, samples: int) -> pa.Array:
    words, word_ids = split_words(texts, lower=True)
    terms = word_ids.rows.astype(np.int64) * len(words) + word_ids.values
    terms, counts = np.unique(terms, return_counts=True)
    text_starts = terms.searchsorted(np.arange(len(texts)) * len(words))

    # The same (word, count) pair occurs in many texts, so hash each distinct pair only once.
    unique_pairs, pair_ids = dictionary_encode(
        pa.array(counts * len(words) + terms % len(words))
    )
    weights, pair_word_ids = np.divmod(unique_pairs.to_numpy(), len(words))
    seeds = hash_strings(words)[pair_word_ids]
    log_weights = np.log(weights).astype(np.float32)
    pair_ids = pair_ids.astype(np.intp)

    fingerprints = np.empty((len(texts), samples), ">u2")
    for sample_index in range(samples):
        keys = _weighted_minhash_keys(seeds, log_weights, sample_index)
        fingerprints[:, sample_index] = (
            np.minimum.reduceat(keys[pair_ids], text_starts) & 0xFFFF
        )
    return pa.array([row.tobytes() for row in fingerprints], pa.binary())


def _weighted_minhash_keys(
    seeds: np.ndarray, log_weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Return a sort key per weighted word. The minimum key's low 16 bits are the sample's hash."""
    draws = np.ascontiguousarray(
        random_bits(seeds, sample_index).view("<u2").reshape(-1, 4).T
    )
    uniform = (draws[1:].astype(np.float32) + 0.5) * (1 / _DRAW_VALUES)
    bin_width = _GAMMA_QUANTILES.take(draws[0])
    bin_offset = uniform[0]
    scale = -np.log(uniform[1] * uniform[2])
    bin_index = np.floor(log_weights / bin_width + bin_offset)
    score = scale * np.exp(bin_width * (bin_offset - bin_index - 1))
    sample_hash = draws[0] + draws[1] + bin_index.astype(np.uint16)
    # Positive floats keep their sort order when reinterpreted as integers.
    return score.view(np.int32).astype(np.int64) << 16 | sample_hash


def _gamma_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table for Gamma(2, 1), with one entry per 16-bit value."""
    grid = np.geomspace(1e-3, 20, 10_000)
    probabilities = (np.arange(_DRAW_VALUES) + 0.5) / _DRAW_VALUES
    return np.interp(probabilities, 1 - (1 + grid) * np.exp(-grid), grid).astype(
        np.float32
    )


_GAMMA_QUANTILES = _gamma_quantiles()
