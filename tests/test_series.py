"""Tests that operators that split hot keys match a sequential pass over each key."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from sensorlake.forecasting.features import prepare_feature_rows
from sensorlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    with_group_aggregates,
)
from sensorlake.operators.neighbours import filter_with_previous
from sensorlake.operators.ranking import with_running_total
from sensorlake.operators.series import TASK_ROWS_SETTING, order_and_fill_series
from sensorlake.session import default_parallelism, settings
from tests.brute_force import build_city_series, fill_nulls
from tests.building import (
    START,
    collect_column,
    make_dataset_df,
    rows_per_task,
    make_serving_df,
    values,
)
from tests.comparing import physical_plan


@pytest.fixture(autouse=True)
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("task_rows", ["30", "120", "300", "10000"])
def test_row_numbers_and_null_fills_are_independent_of_block_size(
    spark, awkward, task_rows
):
    rng = Random(3)
    sparse_co = [{"co": 0.5 * i if rng.random() < 0.01 else None} for i in range(9999)]
    rows = [row | co for row, co in zip(awkward["serving_readings"], sparse_co)]
    fill_cols = ["aqi", "co", "so2"]
    expected = []
    for series in build_city_series(rows).values():
        columns = [fill_nulls(series, name) for name in fill_cols]
        for position, (row, *filled_values) in enumerate(zip(series, *columns), 1):
            expected.append((row["row_id"], position, len(series), *filled_values))
    readings_df = prepare_feature_rows(make_dataset_df(spark, "serving_readings", rows))
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        ordered_df = order_and_fill_series(readings_df, "row_id", fill_cols)
    assert values(
        ordered_df, "row_id", "position", "series_rows", *fill_cols
    ) == sorted(expected)


@pytest.mark.parametrize(
    "polled", [{}, {"timestamp": START}], ids=["hourly", "all at once"]
)
def test_skewed_city_is_distributed_across_tasks(spark, polled):
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        ordered_df = order_and_fill_series(
            make_serving_df(spark, [polled] * 2000), "row_id"
        )
    assert rows_per_task(ordered_df)[0] < 700
    assert values(ordered_df, "row_id", "position") == [(i, i + 1) for i in range(2000)]


def test_large_city_series_is_split_by_default(spark):
    readings_df = spark.range(200_000).selectExpr(
        "'A' AS city_name", "timestamp(id) AS timestamp"
    )
    assert len(rows_per_task(order_and_fill_series(readings_df))) >= min(
        default_parallelism(spark), 2
    )


@pytest.mark.parametrize("hours_per_block", [1, 2, 7, 1000])
def test_previous_row_is_found_across_block_boundaries(spark, hours_per_block):
    aqi = Random(5).choices([1, 2], [4, 1], k=90)
    readings_df = make_serving_df(
        spark, [{"idx": i % 2, "aqi": value} for i, value in enumerate(aqi)]
    )
    block_id = F.expr(f"row_id div {hours_per_block}")
    changes_df = filter_with_previous(
        readings_df, ["idx"], block_id, "aqi != previous.aqi"
    )
    expected = [(i, i - 2) for i in range(2, len(aqi)) if aqi[i] != aqi[i - 2]]
    assert values(changes_df, "row_id", "previous.row_id AS before") == expected


def test_running_total_is_distributed_across_tasks(spark):
    totals_df = with_running_total(spark.range(1000), [F.desc("id")], "id")
    assert collect_column(totals_df, "so_far") == list(accumulate(range(999, -1, -1)))
    assert set(collect_column(totals_df, "total")) == {sum(range(1000))}
    assert rows_per_task(totals_df)[0] < 500


def test_group_aggregates_distribute_hot_key_across_tasks(spark):
    skewed_df = spark.range(3000).selectExpr("id", "greatest(id - 2000, 0) AS page")
    grouped_df = with_group_aggregates(
        skewed_df, "page", "id", size=(F.sum, F.lit(1)), first=(F.min, "id")
    )
    expected = [(i, 2001, 0) if i <= 2000 else (i, 1, i) for i in range(3000)]
    assert values(grouped_df, "id", "size", "first") == expected
    assert rows_per_task(grouped_df)[0] < 1000


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(10).selectExpr(
            "id", f"repeat('x', {text_length}) AS name"
        )
        return physical_plan(spark.range(100).join(broadcast_if_small(lookup_df), "id"))

    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert "BroadcastHashJoin" in get_join_plan(text_length=5)
        assert "Broadcast" not in get_join_plan(text_length=500)
