"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm.bags import ShingleBags, bag_min_hash, pairwise_intersection_sizes
from sensorlake.llm.near_duplicates import (
    DedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING
from sensorlake.session import settings
from tests.building import values
from tests.llm.corpus import create_documents_df, collect_ordered_column, prose


def bag(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def similarity(first: Counter, second: Counter) -> float:
    intersection_size = sum(
        min(first[shingle], second[shingle]) for shingle in first.keys() & second.keys()
    )
    return intersection_size / (first.total() + second.total() - intersection_size)


def cluster_by_brute_force(texts: list[str | None]) -> list[int]:
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangle() -> list[str]:
    """Build groups above and below the similarity threshold, a long transitive chain and texts sharing a passage."""
    chain_words = prose(7, 600).split()
    corpus = [mutate_text(prose(2), seed, seed % 7) for seed in range(90)]
    corpus += [
        " ".join(chain_words[start : start + 200]) for start in range(0, 400, 16)
    ]
    corpus += [f"{prose(3, 150)} {prose(100 + seed, 10 + seed)}" for seed in range(60)]
    corpus += [mutate_text(prose(200 + seed // 2), seed, 2) for seed in range(40)]
    corpus += ["ho " * count for count in (40, 44, 104, 1000)]
    Random(0).shuffle(corpus)
    return corpus


def test_clusters_match_brute_force(spark, tangle, texts):
    corpus = tangle + texts
    actual = collect_ordered_column(
        cluster_near_duplicates(create_documents_df(spark, corpus)), "class_id"
    )
    assert actual == cluster_by_brute_force(corpus)


def test_oversized_candidate_groups_match_brute_force_without_broadcast(spark, tangle):
    small_block_config = DedupConfig(block_shingles=1500, crowded_blocks=3)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        actual = collect_ordered_column(
            cluster_near_duplicates(
                create_documents_df(spark, tangle), small_block_config
            ),
            "class_id",
        )
    assert actual == cluster_by_brute_force(tangle)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    df = create_documents_df(
        spark, [" ".join(part) for part in (words, words[:84], words[21:])]
    )
    assert collect_ordered_column(cluster_near_duplicates(df), "class_id") == [0, 0, 2]


def test_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark):
    ids_and_texts = [
        (5, "same"),
        (5, "same"),
        (9, "Same"),
        (7, "b"),
        (7, "a"),
        (None, "same"),
    ]
    df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in ids_and_texts]
    )
    deduplicated_df = drop_near_duplicates(
        df.selectExpr("doc_id", "text", "1 AS class_id", "2 AS size")
    )
    assert values(deduplicated_df) == [
        (None, "same", 1, 2),
        (5, "same", 1, 2),
        (7, "a", 1, 2),
    ]


def test_minhash_estimates_weighted_jaccard_similarity_without_bias():
    rng, num_hashes = Random(1), 2048
    bags = [
        Counter({f"w{i}": rng.randint(1, max_count) for i in range(vocab_size)})
        for vocab_size in (1, 5, 3000)
        for max_count in (2, 9, 70)
        for _ in range(2)
    ]
    texts = pa.array([" ".join(word_counts.elements()) for word_counts in bags])
    signatures = bag_min_hash(ShingleBags.of(texts, width=1), num_hashes)
    expected = np.array(list(map(similarity, bags[::2], bags[1::2])))
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - expected
    assert (np.abs(errors) <= 4 * np.sqrt(expected * (1 - expected) / num_hashes)).all()
    assert (
        bag_min_hash(ShingleBags.of(texts[7:8], width=1), num_hashes) == signatures[7]
    ).all()


def test_intersection_sizes_count_repeated_shingles(tangle):
    bags = list(map(bag, tangle))
    actual = pairwise_intersection_sizes(
        ShingleBags.of(pa.array(tangle), width=5).as_sets()
    )
    for a, b in combinations(range(0, len(bags), 3), 2):
        assert actual[a, b] == actual[b, a] == (bags[a] & bags[b]).total()
