"""Tests that fingerprint collision rates estimate the weighted Jaccard similarity of word counts."""

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.fingerprints import add_fingerprints, estimate_similarity
from tests.llm.corpus import create_documents_df, collect_ordered_column, prose


def compute_similarities(spark, pairs: list[tuple], samples: int) -> list[float]:
    df = create_documents_df(
        spark, [{"text": first, "source": second} for first, second in pairs]
    )
    df = add_fingerprints(
        add_fingerprints(df, samples=samples), "source", "other", samples
    )
    return collect_ordered_column(
        df.withColumn("likeness", estimate_similarity("fingerprint", "other")),
        "likeness",
    )


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng, samples = Random(0), 4096
    bags = [
        [
            Counter({f"w{i}": rng.randint(0, max_count) for i in range(vocab_size)})
            for _ in range(2)
        ]
        for vocab_size in (3, 10, 400)
        for max_count in (2, 5, 300)
    ]
    bags += [[Counter(a=1), Counter(a=4)], [Counter(a=1000), Counter(a=900, b=100)]]
    expected = np.array([(a & b).total() / (a | b).total() for a, b in bags])
    pairs = [[" ".join(bag.elements()) for bag in pair] for pair in bags]
    errors = np.array(compute_similarities(spark, pairs, samples)) - expected
    assert (
        np.abs(errors) <= 4 * np.sqrt(expected * (1 - expected) / samples) + 1e-3
    ).all()
    assert abs(errors.mean()) < 0.007


def test_similarity_ignores_order_case_and_whitespace_and_matches_empty_texts(spark):
    pairs = [("a B  a", "b\na A"), (None, " "), ("", "a"), ("x y", "z")]
    assert compute_similarities(spark, pairs, samples=64) == [1, 1, 0, 0]


def test_fingerprint_is_independent_of_other_rows(spark, texts):
    batch_result = collect_ordered_column(
        add_fingerprints(create_documents_df(spark, texts)), "fingerprint"
    )
    single_result = collect_ordered_column(
        add_fingerprints(create_documents_df(spark, [prose(1)])), "fingerprint"
    )
    assert batch_result[-2:] == 2 * single_result and {
        len(fingerprint) for fingerprint in batch_result
    } == {128}


def test_similarity_to_null_fingerprint_is_null(spark):
    pair_df = spark.sql("SELECT X'0102' AS known, binary(NULL) AS unknown")
    similarities = F.array(
        estimate_similarity("known", "unknown"), estimate_similarity("unknown", "known")
    )
    assert pair_df.select(similarities).first()[0] == [None, None]
