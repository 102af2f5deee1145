"""A fastText-style quality classifier over averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words,
word bigrams and the character n-grams of each word are hashed to rows of an embedding table. A
text is represented by the mean of its embeddings, and a softmax layer maps that to two class
probabilities. The model is trained by stochastic gradient descent on a bounded sample, and scores
every text in one scan without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    MEBIBYTE,
    RaggedArray,
    iter_chunks,
    hash_strings,
    limit_arrow_batch_bytes,
    map_texts,
    mix64,
    counts_to_offsets,
    split_words,
)
from sensorlake.llm.columns import text_or_empty
from sensorlake.llm.sampling import bottom_k_sample
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.session import materialize
from sensorlake.sources.datasets import create_small_df

QUALITY_THRESHOLD = 0.3

_NGRAM_SIZES = (3, 4)

# Weight a doubled word about as much as all of a word's n-grams, which would otherwise dominate.
_DOUBLED_WORD_WEIGHT = 10

# Averaging shrinks each embedding's gradient, so embedding updates are normalized to this scale.
_EMBEDDING_STRIDE = 20

_SCORING_CHUNK_BYTES = 4 * MEBIBYTE
_EXAMPLE_CHUNK_BYTES = MEBIBYTE // 2
_PARAMS_PER_ROW = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses a pseudo-random sample of whole labelled texts, capped at ``max_documents`` texts
    and ``max_characters`` characters in total. The training task holds up to about 16 bytes per
    sampled character; the driver receives only the model. Training runs for ``updates`` steps, or
    fewer if a very small sample reaches ``max_epochs`` epochs first.
    """

    max_documents: int = 5_000
    max_characters: int = 20_000_000
    buckets: int = 2**18
    dimensions: int = 8
    updates: int = 15_000
    max_epochs: int = 250
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray


class _Example(NamedTuple):
    features: np.ndarray
    shares: np.ndarray
    label: int


def train_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train the model on ``documents_df`` (doc_id, text) and ``labels_df`` (doc_id, quality).

    Only labels of 0 or 1 with a matching document are used, and rows are deduplicated. The model is
    independent of row order and partitioning. With no labels, it scores every text 0.5.
    """
    limit_arrow_batch_bytes(documents_df.sparkSession)
    # SGD is sequential, so train on the bounded sample in a single task.
    param_rows = (
        _sample_texts(documents_df, labels_df, training)
        .repartition(1)
        .sortWithinPartitions("draw", "quality")
        .mapInArrow(partial(_fit, training), "numbers binary")
        .collect()
    )
    if not param_rows:
        return _run_sgd([], training)
    params = np.concatenate(
        [np.frombuffer(row.numbers, np.float32) for row in param_rows]
    )
    vectors = params[:-2].reshape(-1, training.dimensions)
    return QualityModel(
        *np.split(vectors, [training.buckets]), class_biases=params[-2:]
    )


def score_quality(
    documents_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of quality 1, based only on the row's full text.

    Null, empty and blank texts all get the same score. All rows, including duplicates, and all
    other columns are preserved; an existing ``score`` column is replaced.
    """
    # Averaging and the output layer are linear, so tasks need only one scalar per embedding.
    log_odds = model.embeddings @ (model.class_weights[1] - model.class_weights[0])
    bias = float(model.class_biases[1] - model.class_biases[0])

    def score_chunk(texts: pa.Array) -> pa.Array:
        word_ids, word_features, bigram_features = _features(texts, len(log_odds))
        total = word_ids.totals(
            word_features.totals(log_odds)
        ) + bigram_features.totals(log_odds)
        feature_counts = (
            word_ids.totals(word_features.lengths) + bigram_features.lengths
        )
        return pa.array(np.exp(-np.logaddexp(0, -total / feature_counts - bias)))

    return documents_df.withColumn(
        "score", map_texts(score_chunk, text_col, "double", _SCORING_CHUNK_BYTES)
    )


def _features(
    texts: pa.Array, num_buckets: int
) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
    """Return word ids per text, features per distinct word, and bigram features per text."""
    words, word_ids = split_words(texts, lower=False)
    hashes = hash_strings(words)
    # Hash a bigram by the difference of its word hashes, so that all doubled words share a feature.
    bigram_hashes = mix64(np.diff(hashes[word_ids.values], prepend=hashes[:1]))
    repeats = np.where(bigram_hashes == 0, _DOUBLED_WORD_WEIGHT, 1)
    repeats[word_ids.offsets[:-1]] = 0
    bigrams = RaggedArray(
        np.repeat(bigram_hashes, repeats), counts_to_offsets(repeats)[word_ids.offsets]
    )
    subwords = _hash_subwords(words, hashes)
    return (
        word_ids,
        _bucketize_hashes(subwords, num_buckets),
        _bucketize_hashes(bigrams, num_buckets),
    )


def _hash_subwords(words: pa.Array, word_hashes: np.ndarray) -> RaggedArray:
    """Return the hashes of each word and its character n-grams, including word boundaries."""
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_chars = RaggedArray.of_lengths(
        code_points, pc.utf8_length(words).to_numpy() + 2
    )
    ends = word_chars.offsets[1:]
    hashes = np.empty((len(code_points), len(_NGRAM_SIZES)), np.uint64)
    valid = np.empty(hashes.shape, bool)
    ngram_hashes = mix64(code_points)
    in_bounds = np.ones(len(code_points), bool)
    for size in range(2, max(_NGRAM_SIZES) + 1):
        ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - size))
        in_bounds[np.maximum(ends - size + 1, 0)] = False
        if size in _NGRAM_SIZES:
            hashes[:, _NGRAM_SIZES.index(size)], valid[:, _NGRAM_SIZES.index(size)] = (
                ngram_hashes,
                in_bounds,
            )
    hashes[ends - 1, 0], valid[ends - 1, 0] = word_hashes, True
    return RaggedArray(hashes.ravel(), word_chars.offsets * len(_NGRAM_SIZES)).where(
        valid.ravel()
    )


def _bucketize_hashes(hashes: RaggedArray, num_buckets: int) -> RaggedArray:
    return RaggedArray(
        ((hashes.values >> 32) * num_buckets >> 32).astype(np.int32), hashes.offsets
    )


def _iter_feature_frequencies(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features and their relative frequencies."""
    for chunk in iter_chunks(texts, pc.binary_length(texts), _EXAMPLE_CHUNK_BYTES):
        word_ids, word_features, bigram_features = _features(chunk, num_buckets)
        parts = word_ids.expand(word_features), bigram_features
        for text_features in zip(
            *[np.split(part.values, part.offsets[1:-1]) for part in parts]
        ):
            features, counts = np.unique(
                np.concatenate(text_features), return_counts=True
            )
            yield features, (counts / counts.sum()).astype(np.float32)


def _sample_texts(
    documents_df: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample on ids and lengths first, so that only the sampled texts are shuffled."""
    texts_df = documents_df.select("doc_id", text_or_empty("text").alias("text"))
    texts_df = texts_df.withColumn(
        "draw", F.xxhash64(F.lit(training.seed), "doc_id", "text")
    )
    valid_labels_df = (
        labels_df.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    candidates_df = materialize(
        texts_df.select("draw", "doc_id", F.length("text").alias("characters"))
        .where(F.col("characters") <= training.max_characters)
        .distinct()
        .join(hint_shuffle_join(valid_labels_df), "doc_id")
    )
    rows = bottom_k_sample(candidates_df, training.max_documents)
    cumulative_chars = accumulate(row.characters for row in rows)
    rows = [
        row
        for row, total in zip(rows, cumulative_chars)
        if total <= training.max_characters
    ]
    sample_df = F.broadcast(
        create_small_df(documents_df.sparkSession, rows, candidates_df.schema)
    )
    return (
        texts_df.join(sample_df, ["draw", "doc_id"])
        .distinct()
        .select("draw", "quality", "text")
    )


def _fit(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train the model and yield its flattened embeddings, class weights and biases in chunks."""
    pa.set_memory_pool(pa.system_memory_pool())
    examples = (
        _Example(features, frequencies, label)
        for batch in batches
        for (features, frequencies), label in zip(
            _iter_feature_frequencies(batch["text"], training.buckets),
            batch["quality"].to_pylist(),
        )
    )
    model = _run_sgd(list(examples), training)
    pa.system_memory_pool().release_unused()
    params = np.concatenate(
        [model.embeddings, model.class_weights, model.class_biases], axis=None
    )
    for start in range(0, len(params), _PARAMS_PER_ROW):
        yield pa.record_batch(
            {"numbers": [params[start : start + _PARAMS_PER_ROW].tobytes()]}
        )


def _run_sgd(examples: list[_Example], training: TrainingConfig) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    weights = rng.normal(0, training.dimensions**-0.5, (2, training.dimensions))
    weights = weights.astype(np.float32)
    biases = np.zeros(2, np.float32)
    if not examples:
        return QualityModel(embeddings, weights, biases)

    num_steps = min(training.updates, training.max_epochs * len(examples))
    epochs = (rng.permutation(len(examples)) for _ in count())
    for step, example_index in enumerate(
        islice(chain.from_iterable(epochs), num_steps)
    ):
        features, frequencies, label = examples[example_index]
        learning_rate = training.learning_rate * (1 - step / num_steps)
        vectors = embeddings.take(features, axis=0)
        mean = frequencies @ vectors
        logits = weights @ mean + biases
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        step_size = learning_rate * _EMBEDDING_STRIDE / np.linalg.norm(frequencies)
        vectors -= np.outer(frequencies, error @ weights * step_size)
        embeddings[features] = vectors
        weights -= np.outer(
            error, mean * (learning_rate / (1 + mean @ mean) / training.dimensions)
        )
        biases -= error * (learning_rate / training.dimensions)
    return QualityModel(embeddings, weights, biases)
