"""Tests for the quality classifier's held-out accuracy and which inputs affect training and scoring."""

import tracemalloc
import zlib

import numpy as np
import pytest

from sensorlake.llm import queries
from sensorlake.llm.classifier import TrainingConfig, score_quality, train_classifier
from sensorlake.llm.models import load_model, save_model
from tests.building import values
from tests.llm.corpus import (
    create_documents_df,
    collect_ordered_column,
    prose,
    create_table_df,
)

FAST_TRAINING_CONFIG = TrainingConfig(updates=1500, buckets=2**14)


def made_up(seed: int) -> str:
    """Generate clean prose for odd seeds and deliberately corrupted prose for even seeds."""
    words = prose(seed, 60).split()
    corrupted_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[1]} " * 60,
    )
    return " ".join(words) if seed % 2 else corrupted_texts[seed % 3]


@pytest.fixture(scope="module")
def labels(spark):
    return create_table_df(
        spark, "labels", [{"doc_id": i, "quality": i % 2} for i in range(120)]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(spark, list(map(made_up, range(200))))


@pytest.fixture(scope="module")
def model(corpus, labels):
    return train_classifier(corpus, labels, FAST_TRAINING_CONFIG)


def test_held_out_sample_documents_are_classified_correctly(spark, samples):
    data_dir = str(samples / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = values(labelled_df, "doc_id", "held_out", "predicted = quality")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in rows
    )
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) > 0.95


def test_generalizes_to_unseen_texts(corpus, model):
    scores = np.array(collect_ordered_column(score_quality(corpus, model), "score"))[
        120:
    ]
    assert np.mean((scores >= 0.3) == np.arange(80) % 2) > 0.95


def test_score_depends_only_on_full_text(spark, texts, model):
    corrupted_text = prose(1) + " | ".join(prose(2, 4000).split())
    scores = collect_ordered_column(
        score_quality(create_documents_df(spark, [corrupted_text, *texts]), model),
        "score",
    )
    single_doc_df = create_documents_df(
        spark, [{"doc_id": 99, "text": prose(1), "lang": None, "source": "other"}]
    )
    assert (
        scores[-1]
        == score_quality(single_doc_df, model).first().score
        > 0.5
        > scores[0]
    )
    assert len(set(scores[1:5])) == 1 and all(0 <= score <= 1 for score in scores)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, corpus, labels, model
):
    invalid_labels = [
        {"doc_id": 150},
        {"doc_id": 151, "quality": 7},
        {"doc_id": 999, "quality": 0},
    ]
    noisy_labels_df = labels.union(labels).union(
        create_table_df(spark, "labels", [*invalid_labels, {"quality": 1}])
    )
    retrained_model = train_classifier(
        corpus.union(corpus).repartition(5), noisy_labels_df, FAST_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_documents": 2}, {"max_characters": 1000}])
def test_training_sample_respects_size_limits(corpus, labels, model, bound):
    limited_model = train_classifier(
        corpus, labels, TrainingConfig(updates=10, buckets=2**14, **bound)
    )
    nonzero_buckets = [
        np.count_nonzero(m.embeddings.any(axis=1)) for m in (limited_model, model)
    ]
    assert 0 < nonzero_buckets[0] < 2000 < nonzero_buckets[1]


def test_max_epochs_limits_updates_on_small_sample(corpus, labels):
    small_labels_df = labels.where("doc_id < 4")
    epoch_limited_model = train_classifier(
        corpus, small_labels_df, TrainingConfig(buckets=2**14, max_epochs=5)
    )
    update_limited_model = train_classifier(
        corpus, small_labels_df, TrainingConfig(buckets=2**14, updates=20)
    )
    assert np.array_equal(
        epoch_limited_model.embeddings, update_limited_model.embeddings
    )


def test_driver_memory_is_bounded_by_model_size_not_sample_size(spark, model):
    texts = [prose(seed, 1000) for seed in range(1000)]
    labels_df = create_table_df(
        spark, "labels", [{"doc_id": i, "quality": i % 2} for i in range(1000)]
    )
    documents_df = create_documents_df(spark, texts)
    tracemalloc.start()
    try:
        fitted_model = train_classifier(documents_df, labels_df, FAST_TRAINING_CONFIG)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        fitted_model.embeddings.any()
        and peak_bytes < 6 * model.embeddings.nbytes < sum(map(len, texts))
    )


def test_reloaded_model_produces_same_scores(spark, corpus, model, tmp_path):
    save_model(spark, str(tmp_path), model)
    rescored_df = score_quality(corpus, load_model(spark, str(tmp_path)))
    assert collect_ordered_column(rescored_df, "score") == collect_ordered_column(
        score_quality(corpus, model), "score"
    )


def test_scores_default_to_half_without_labels(spark, corpus_dir):
    assert set(
        collect_ordered_column(queries.quality_scores(spark, corpus_dir), "score")
    ) == {0.5}
