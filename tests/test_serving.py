"""Tests for loading the serving stores and applying retention to them."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sensorlake.jobs import serving as jobs
from sensorlake.jobs.reports import run_report
from sensorlake.jobs.retention import apply_retention
from sensorlake.operators.dashboards import (
    aqi_trend,
    city_summary,
    document_summary,
    status_lines,
)
from sensorlake.plans import inputs
from sensorlake.schemas import DOCUMENT
from sensorlake.sources import stores
from sensorlake.sources.deployment import Deployment
from tests.building import (
    time_at,
    collect_column,
    make_dataset_df,
    with_task_failure,
    reading,
    make_serving_df,
    values,
    write_datasets,
)


@pytest.fixture
def lake(spark):
    return lambda *rows: make_dataset_df(spark, "lake_readings", list(rows))


def test_sync_overwrites_atomically_and_reports_counts_per_city(
    spark, lake, tmp_path, reported
):
    table = stores.serving_table(spark, str(tmp_path))
    jobs.sync_serving_table(lake(reading("Old")), table)
    assert jobs.sync_serving_table(lake(reading(), reading(), {}), table) == 3
    assert [tuple(row.values()) for row in reported("rows per city")] == [
        ("A", 2),
        (None, 1),
    ]
    with pytest.raises(PySparkException):
        jobs.sync_serving_table(with_task_failure(lake(reading("New"))), table)
    assert collect_column(table.read(), "city_name") == [None, "A", "A"]


def test_document_sync_writes_explicit_nulls_and_truncates_on_empty_lake(
    spark, lake, tmp_path, told
):
    collection = stores.document_collection(spark, str(tmp_path))
    jobs.sync_documents(lake({}), collection)
    files = Path(*collection.live_folders()).glob("*.json")
    assert json.loads("".join(map(Path.read_text, files))) == dict.fromkeys(
        DOCUMENT.names
    )
    assert "sample document" in told.text
    assert jobs.sync_documents(lake(), collection) == collection.read().count() == 0
    assert "the lake is empty" in told.text


def test_table_and_document_syncs_accept_sorted_and_repartitioned_input(
    spark, tmp_path, reported
):
    lake_df = inputs.read_lake_readings(
        spark, write_datasets(tmp_path, lake_readings=[reading(), reading("B"), {}])
    )
    table = stores.serving_table(spark, f"{tmp_path}/serving")
    collection = stores.document_collection(spark, f"{tmp_path}/documents")
    results = []
    for df in (
        lake_df,
        lake_df.orderBy("idx"),
        lake_df.repartition(7, "idx"),
        lake_df.hint("rebalance"),
    ):
        assert (
            jobs.sync_serving_table(df, table)
            == jobs.sync_documents(df, collection)
            == 3
        )
        results.append((values(table.read()), values(collection.read())))
    assert results == [results[0]] * 4
    assert [row["city_name"] for row in reported("documents per city")] == [
        "A",
        "B",
        None,
    ]
    assert [list(row) for row in reported("sample document")] == [DOCUMENT.names]


def test_dashboard_breaks_ties_by_content_regardless_of_input_order(
    spark, lake, tmp_path
):
    tied_rows = [reading(idx=i // 2, aqi=i) for i in range(40)]
    results = []
    for rows in (tied_rows, tied_rows[::-1]):
        jobs.sync_serving_table(
            lake(*rows), stores.serving_table(spark, f"{tmp_path}/serving")
        )
        latest_df = run_report(
            Deployment(spark, str(tmp_path)), "latest_reading_per_city"
        )
        results += collect_column(latest_df, "aqi")
    assert results in ([38, 38], [39, 39])


def test_backfill_overwrites_only_hours_in_input(spark, lake, tmp_path):
    table = stores.hourly_metrics_table(spark, str(tmp_path))
    jobs.backfill_hourly_metrics(
        lake(reading(aqi=1), reading(time=time_at(1), aqi=2)), table
    )
    for _ in range(2):
        jobs.backfill_hourly_metrics(lake(reading(aqi=7), reading(aqi=None)), table)
        assert values(table.read(), "avg_aqi", "record_count") == [(2.0, 1), (7.0, 2)]


def test_merge_lake_is_idempotent(spark, lake, tmp_path):
    table = stores.keyed_serving_table(spark, str(tmp_path / "serving"))
    quarantine = stores.serving_quarantine_table(spark, str(tmp_path / "keyless"))
    rows = [reading(station=name) for name in "abc"] + [reading(time="soon")]
    jobs.merge_lake(lake(*rows), table, quarantine)
    merged_rows = values(table.read())
    jobs.merge_lake(lake(*reversed(rows)), table, quarantine)
    assert values(table.read()) == merged_rows and len(merged_rows) == 1
    assert values(quarantine.read(), "fetch_timestamp", "reason") == [
        ("soon", "bad_timestamp")
    ]


def test_retention_keeps_cutoff_and_null_timestamps_and_is_idempotent(spark, tmp_path):
    table = stores.serving_table(spark, str(tmp_path))
    timestamps = [time_at(0, -0.001), time_at(0), time_at(72), None]
    table.replace(make_serving_df(spark, [{"timestamp": ts} for ts in timestamps]))
    for removed_count in (1, 0):
        report_df = apply_retention(table, days=2, as_of=time_at(48))
        assert values(report_df) == [("A", removed_count, 3, 1, time_at(0))]


def test_aqi_trend_range_is_inclusive(spark):
    readings_df = make_serving_df(spark, [{"aqi": aqi} for aqi in range(5)])
    assert collect_column(
        aqi_trend(readings_df, start=time_at(1), end=time_at(3)), "avg_aqi"
    ) == [1, 2, 3]
    assert collect_column(aqi_trend(readings_df, end=time_at(0)), "avg_aqi") == [0]


def test_summaries_round_halves_exactly(spark):
    aqi_by_city = {"a": [-2, -3], "b": [2, 3], "c": [23] + [0] * 19}
    rows = [
        {"city_name": city, "aqi": value}
        for city in aqi_by_city
        for value in aqi_by_city[city]
    ]
    readings_df = make_serving_df(spark, rows)
    assert collect_column(city_summary(readings_df), "avg_aqi") == [-2.5, 1.2, 2.5]
    assert collect_column(document_summary(readings_df), "avg_aqi") == [-2, 1, 3]
    assert (
        collect_column(status_lines(readings_df), "line")[0]
        == "  a: 2 records (avg AQI: -3)"
    )
