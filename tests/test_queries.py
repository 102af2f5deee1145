"""Tests for catalog queries against their reference SQL and on empty inputs."""

import re
from pathlib import Path

import pytest

from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING
from sensorlake.operators.series import TASK_ROWS_SETTING
from sensorlake.plans.catalog import get_all_queries, get_reference_sql
from sensorlake.session import settings
from tests.comparing import assert_matches_sql, physical_plan

QUERIES = get_all_queries()
SQL_QUERIES = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_REQUIRING_READINGS = [
    "recent_window_export",
    "city_forecast_publish",
    "window_file_forecast",
    "stream_forecast_refresh",
]
ROW_PER_STORE_QUERIES = ["storage_reclaim_run"]
OTHER_QUERIES = [
    name
    for name in QUERIES
    if name not in SQL_QUERIES + QUERIES_REQUIRING_READINGS + ROW_PER_STORE_QUERIES
]

# Force the plans used for large inputs: disable broadcast joins and split cities into blocks.
LARGE_INPUT_CONF = {BROADCAST_LIMIT_SETTING: "-1", TASK_ROWS_SETTING: "200"}


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql_on_sample_data(spark, samples, name):
    query = QUERIES[name]
    data_dir = str(samples / "sf0.001")
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in physical_plan(result_df)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql_on_edge_cases_with_large_input_plans(spark, awkward_dir, name):
    query = QUERIES[name]
    with settings(spark, LARGE_INPUT_CONF):
        result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df, get_reference_sql(query), awkward_dir)
    assert "BroadcastExchange" not in physical_plan(result_df)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize("name", QUERIES_REQUIRING_READINGS)
def test_raises_on_insufficient_readings(spark, empty_dir, name):
    with pytest.raises(ValueError, match="readings"):
        QUERIES[name](spark, empty_dir)


def test_docs_list_every_query():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    assert re.findall(r"^\| `(\w+)`", docs_path.read_text(), re.MULTILINE) == list(
        QUERIES
    )
