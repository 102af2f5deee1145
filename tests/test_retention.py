"""Tests for retention across stores: row expiry, partition rewrites and file cleanup."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs.retention import reclaim_storage, open_retained_stores
from sensorlake.operators.flatten import flatten_to_serving_rows
from sensorlake.operators.hourly import hourly_metrics
from sensorlake.operators.messages import parse_flat_readings, parse_keyed_readings
from sensorlake.plans.serving import RECLAIMED_ROWS_SQL, storage_reclaim_run
from tests.building import (
    time_at,
    list_data_files,
    make_dataset_df,
    make_message,
    reading,
    values,
)
from tests.comparing import assert_matches_sql

HOURS = (1, 2, 35, 36, 37, 60)


@pytest.fixture
def tables(spark, tmp_path):
    """Load each store with three days of polls in one batch. Lake and serving also get an undated reading."""
    polls = [reading(time=time_at(hour)) for hour in HOURS]
    lake_df = make_dataset_df(spark, "lake_readings", [*polls, reading(time="soon")])
    messages = [
        make_message(hour, poll, logged_at=time_at(hour))
        for hour, poll in zip(HOURS, polls)
    ]
    log_df = make_dataset_df(spark, "message_log", messages)
    tables = open_retained_stores(spark, str(tmp_path))
    tables["lake"].append(lake_df)
    tables["serving"].append(flatten_to_serving_rows(lake_df))
    tables["latest_readings"].append(parse_keyed_readings(log_df))
    hourly_df = hourly_metrics(
        parse_flat_readings(log_df), logged_at=F.max("logged_at")
    )
    tables["hourly_metrics"].append(hourly_df)
    return tables


def test_reclaim_rewrites_only_cutoff_partition_and_is_idempotent(tables, tmp_path):
    def get_partition_days(files: set[str]) -> list[str]:
        return sorted(file.split("/")[-2][-2:] for file in files)

    files_before = list_data_files(tmp_path)
    retention_periods = dict.fromkeys(tables, timedelta(days=1))
    del retention_periods["serving"]
    report_df = reclaim_storage(tables, time_at(60), retention_periods)
    assert values(report_df, *report_df.columns[:4], "bytes_after < bytes_before") == [
        ("hourly_metrics", 4, 2, time_at(37), True),
        ("lake", 3, 4, time_at(36), True),
        ("latest_readings", 4, 2, time_at(37), True),
        ("serving", 0, 7, time_at(1), False),
    ]
    files_after = list_data_files(tmp_path)
    assert get_partition_days(files_before - files_after) == ["01"] * 3 + ["02"] * 3
    assert get_partition_days(files_after - files_before) == ["02"] * 3

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert values(
        reclaim_storage(tables, time_at(60), retention_periods), "sum(removed)"
    ) == [(0,)]
    assert set(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("data", ["samples", "empty_dir"])
def test_storage_reclaim_run_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    data_dir = str(data_dir / "sf0.001") if data == "samples" else data_dir
    report_df = storage_reclaim_run(spark, data_dir).drop("bytes_before", "bytes_after")
    assert_matches_sql(report_df, RECLAIMED_ROWS_SQL, data_dir)
