"""Test quality rule counts against a Python reference, and filtering on synthetic documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.quality_rules import (
    BASE_COUNTS,
    apply_rules,
    fit_references,
    jensen_shannon_distance,
)
from tests.building import values
from tests.comparing import physical_plan
from tests.llm.corpus import create_documents_df, collect_ordered_column, prose

CLEAN_DOCUMENTS = [
    {"text": prose(seed, 12 + 9 * seed, lang), "lang": lang}
    for seed in range(40)
    for lang in ("en", "de")
]
WORDS = prose(99, 400).split()
LONG_WORDS = " ".join(word for word in WORDS if len(word) > 5)
LOW_QUALITY_TEXTS = [
    " | ".join(WORDS),
    "$$$ ".join(WORDS),
    " ".join(WORDS).upper(),
    LONG_WORDS,
]


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    totals = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    return *totals, len(lines) - len(set(lines)), len(repeated_positions), base_failed


@pytest.fixture(scope="module")
def references(spark):
    """Fit language references on a corpus in which a third of the rows are the same spam text."""
    return fit_references(
        create_documents_df(
            spark,
            [*CLEAN_DOCUMENTS, *LOW_QUALITY_TEXTS, *["BUY now " * 300] * 42, None],
        )
    )


def test_counts_match_python_reference(spark, texts, references):
    rng = Random(0)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "a\n",
        "\n",
        " \r\n",
        "#<\U0001f600\t",
        "b\v",
        "\u00a0",
    ]
    corpus = ["".join(rng.choices(fragments[: 2 + i % 8], k=i)) for i in range(150)]
    corpus += [*texts, "la " * 30_000]
    corpus += [f"a b c d e {prose(0, word_count)} a b c d e" for word_count in (39, 40)]
    result_df = apply_rules(create_documents_df(spark, corpus), references)
    actual = values(
        result_df, "doc_id", *BASE_COUNTS, "base_failed", "base_failed AND kept"
    )
    assert actual == [
        (doc_id, *counts(text or ""), False) for doc_id, text in enumerate(corpus)
    ]


def test_references_are_robust_to_low_quality_and_duplicate_documents(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    assert set(references[1].words[:6]) == {"the", "of", "and", "to", "in", "is"}
    assert references[1].characters[2] < 0.02


def test_keeps_prose_of_any_length_and_rejects_low_quality_text(spark, references):
    mislabelled = [{"text": prose(5, 500, "de"), "lang": lang} for lang in ("en", None)]
    result_df = apply_rules(
        create_documents_df(
            spark, [*LOW_QUALITY_TEXTS, *mislabelled, *CLEAN_DOCUMENTS]
        ),
        references,
    )
    assert collect_ordered_column(result_df, "kept") == [False] * len(
        LOW_QUALITY_TEXTS
    ) + [True] * (2 + len(CLEAN_DOCUMENTS))
    assert not any(collect_ordered_column(result_df, "base_failed"))


def test_only_base_rules_apply_to_short_texts_and_languages_without_reference(
    spark, references
):
    documents_df = create_documents_df(
        spark, [" | ".join(WORDS[:8]), {"text": LOW_QUALITY_TEXTS[0], "lang": "xx"}]
    )
    actual = values(
        apply_rules(documents_df, references), "doc_id", "kept", "char_distance IS NULL"
    )
    assert actual == [(0, True, False), (1, True, True)]
    assert collect_ordered_column(apply_rules(documents_df, []), "kept") == [True, True]


def test_filter_plan_splits_text_once_without_udfs_or_shuffles(
    spark, corpus_dir, references
):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    plan = physical_plan(apply_rules(documents_df, references).where("kept"))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("array_remove(split(") == 1


def test_jensen_shannon_distance_is_sqrt_of_base_2_divergence(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *[jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs]
    )
    assert list(distances_df.first()) == pytest.approx(
        [0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))]
    )
