"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from sensorlake.operators.dashboards import recent_logged_readings
from sensorlake.operators.flatten import filter_by_poll_date, flatten_to_serving_rows
from sensorlake.operators.messages import parse_keyed_readings
from sensorlake.plans import dashboards, ingest, inputs, lake, realtime
from sensorlake.sources.stores import latest_readings_table
from tests.building import (
    time_at,
    collect_column,
    make_dataset_df,
    make_message,
    make_messages_df,
    reading,
    values,
    write_datasets,
)
from tests.comparing import physical_plan


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda query, **options: physical_plan(query(spark, awkward_dir, **options))


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])


def test_aqi_trend_pushes_down_time_range_and_prunes_columns(plan):
    trend_plan = plan(dashboards.aqi_trend, start=time_at(1), end=time_at(2))
    assert get_scanned_columns(trend_plan) == ["city_name", "aqi", "timestamp"]
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(timestamp.*LessThanOrEqual", trend_plan
    )


def test_poll_date_filter_is_pushed_down_and_respects_utc_offsets(spark, tmp_path):
    in_range = [
        "2025-02-28T23:00:00-05:00",
        "2025-03-01T23:59:59.9",
        "2025-03-02T01:00:00+02:00",
    ]
    out_of_range = [
        "2025-02-28T23:59:59",
        "2025-03-01T01:00:00+02:00",
        "2025-03-02T00:00:00",
        None,
    ]
    data_dir = write_datasets(
        tmp_path, lake_readings=[reading(time=ts) for ts in in_range + out_of_range]
    )
    filtered_df = filter_by_poll_date(
        inputs.read_lake_readings(spark, data_dir), time_at().date(), time_at().date()
    )
    assert collect_column(filtered_df, "fetch_timestamp") == in_range
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(fetch_timestamp",
        physical_plan(filtered_df),
    )


def test_key_filter_is_pushed_down_to_keyed_table_scan(spark, tmp_path):
    table = latest_readings_table(spark, str(tmp_path))
    for city in "AB":
        table.upsert(parse_keyed_readings(make_messages_df(spark, reading(city))))
    filtered_df = table.read().where("city_name = 'B'")
    assert re.search(
        r"PushedFilters:.*EqualTo\(city_name,B\)", physical_plan(filtered_df)
    )


def test_unused_nested_fields_are_pruned(plan):
    assert "forecast" not in get_scanned_columns(plan(lake.sensor_completeness))
    assert "iaqi" not in get_scanned_columns(plan(lake.attribution_coverage))
    scanned_cols = get_scanned_columns(
        plan(
            lambda spark, data_dir: flatten_to_serving_rows(
                inputs.read_lake_readings(spark, data_dir)
            )
        )
    )
    assert not {"location", "tz", "attributions", "forecast"} & set(scanned_cols)


@pytest.mark.parametrize(
    "query", [realtime.city_comparison, ingest.topic_reconciliation]
)
def test_topic_filter_is_pushed_down_and_payload_is_parsed_once(plan, query):
    query_plan = plan(query)
    assert re.search(r"PushedFilters:.*\(topic", query_plan)
    assert query_plan.count("cast(payload") == 1


@pytest.mark.parametrize(
    "query",
    [
        dashboards.latest_reading_per_city,
        dashboards.station_latest_board,
        realtime.recent_readings_per_city,
    ],
)
def test_partial_window_group_limit_runs_before_shuffle(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))


def test_only_latest_readings_per_offset_range_are_shuffled(spark):
    messages = [
        make_message(offset, reading(time=time_at(9), aqi=offset))
        for offset in range(4)
    ]
    messages += [
        make_message(4, reading(time=time_at(8), aqi=80)),
        make_message(5, reading(time=time_at(7))),
    ]
    messages += [
        make_message(2**21 + hour, reading(time=time_at(hour), aqi=90))
        for hour in (1, 2, 9)
    ]
    recent_df = recent_logged_readings(
        parse_keyed_readings(make_dataset_df(spark, "message_log", messages)), count=2
    )
    assert re.search(r"dense_rank\(.*\), 2, Partial", physical_plan(recent_df))
    assert values(recent_df, "position", "timestamp", "aqi") == [
        (1, time_at(9), 90),
        (2, time_at(8), 80),
    ]


def test_newest_readings_uses_top_n_without_shuffle(plan):
    query_plan = plan(dashboards.newest_readings)
    assert "TakeOrderedAndProject" in query_plan and "Exchange" not in query_plan
