"""Edge cases for every operator: empty input, duplicate rows, nulls and column name collisions."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sensorlake.llm import bpe, queries, warc
from sensorlake.llm.bags import bag_min_hash
from sensorlake.llm.classifier import score_quality, train_classifier
from sensorlake.llm.crf import fit_crf
from sensorlake.llm.fingerprints import add_fingerprints
from sensorlake.llm.html_blocks import leaf_blocks
from sensorlake.llm.main_text import extract_main_text
from sensorlake.llm.quality_rules import apply_rules, fit_references
from sensorlake.llm.secret_scan import scan_secrets
from sensorlake.llm.token_counts import count_tokens
from tests.building import values
from tests.llm.corpus import create_documents_df, prose, create_table_df

INTERNAL_COLUMN_NAMES = [
    "found",
    "owner",
    "text_key",
    "comparable",
    "_own_0",
    "panel",
    "word",
    "draw",
]
QUERIES = [
    queries.bpe_round_trip,
    queries.token_counts,
    queries.near_duplicates,
    queries.warc_round_trip,
    queries.quality_scores,
    queries.secret_spans,
    queries.packed_pieces,
    queries.quality_verdicts,
]


@pytest.fixture(scope="module")
def adding(spark, ranked) -> dict:
    """Return the operators that add columns to their input, keyed by one output column each."""
    labels_df = create_table_df(spark, "labels", [{"doc_id": 1, "quality": 1}])
    return {
        "ids": lambda df: bpe.encode(df, ranked),
        "decoded": lambda df: bpe.decode(bpe.encode(df, ranked), ranked),
        "n_tokens": lambda df: count_tokens(df, ranked),
        "fingerprint": add_fingerprints,
        "text": lambda df: extract_main_text(df, fit_crf([]), html="source"),
        "score": lambda df: score_quality(df, train_classifier(df, labels_df)),
        "secrets": scan_secrets,
        "kept": lambda df: apply_rules(df, fit_references(df, min_documents=1)),
    }


@pytest.mark.parametrize(
    "output",
    ["ids", "decoded", "n_tokens", "fingerprint", "text", "score", "secrets", "kept"],
)
def test_operators_preserve_input_rows_and_columns(spark, adding, output):
    # The token is a fake credential.
    duplicate_row = {"doc_id": 1, "text": f"{prose(0)} token=madeup1"}
    null_row = dict.fromkeys(["doc_id", "text", "lang", "source"])
    input_df = create_documents_df(spark, [duplicate_row, duplicate_row, null_row])
    input_df = input_df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, "a.b", output.upper()], F.lit("own"))
    )
    result_df = adding[output](input_df)
    assert [name.lower() for name in result_df.columns].count(output) == 1
    actual = values(
        result_df,
        "doc_id",
        f"make_valid_utf8(string({output}))",
        "`a.b`",
        *INTERNAL_COLUMN_NAMES,
    )
    assert [row[0] for row in actual] == [None, 1, 1] and actual[1] == actual[2]
    assert all(
        row[1] not in (None, "own") and set(row[2:]) == {"own"} for row in actual
    )
    assert adding[output](input_df.limit(0)).select(output).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    for name in queries.TABLE_SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert query(spark, str(tmp_path)).collect() == []


def test_executor_code_unpickles_without_importing_package(tmp_path, word_ended):
    executor_objects = [
        word_ended,
        bpe.replay_merges,
        bag_min_hash,
        leaf_blocks,
        warc.read_records,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); exit('sensorlake' in sys.modules)"
    command = [sys.executable, "-I", "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(executor_objects), cwd=tmp_path, check=True
    )


@pytest.mark.parametrize("output", ["ids", "secrets", "kept"])
def test_nested_fields_of_sorted_parquet_input_remain_selectable(
    spark, adding, tmp_path, output
):
    nested_df = create_documents_df(spark, ["a"]).selectExpr(
        "*", "struct('x' AS url, 2 AS size) AS page"
    )
    nested_df.write.parquet(f"{tmp_path}/nested")
    sorted_df = (
        spark.read.parquet(f"{tmp_path}/nested")
        .repartition(3, "lang")
        .orderBy("doc_id")
    )
    assert values(adding[output](sorted_df), "page.url", f"isnotnull({output})") == [
        ("x", True)
    ]
