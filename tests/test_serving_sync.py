"""Tests for incremental sync from the lake to the serving table."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.jobs.serving import sync_serving_incremental, sync_serving_table
from sensorlake.operators.flatten import flatten_to_serving_rows
from sensorlake.sources.lake import create_lake
from sensorlake.sources.stores import serving_table
from sensorlake.streaming.ingest import start_serving_sync
from sensorlake.streaming.runs import await_stream
from tests.building import (
    time_at,
    collect_column,
    list_data_files,
    make_dataset_df,
    delete_last_commit,
    reading,
    values,
)


@pytest.fixture
def lake(spark, tmp_path):
    return create_lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def table(spark, tmp_path):
    return serving_table(spark, f"{tmp_path}/serving")


def create_readings_df(spark, *aqi_values: int):
    return make_dataset_df(
        spark,
        "lake_readings",
        [reading(time=time_at(value), aqi=value) for value in aqi_values],
    )


def test_each_file_is_processed_once_across_restarts_and_failures(
    spark, lake, table, progress
):
    def sync() -> list[int]:
        await_stream(start_serving_sync(lake.path, table, progress, interval=None))
        return collect_column(table.read(), "aqi")

    assert sync() == []
    lake.append(create_readings_df(spark, 1, 1))
    assert sync() == [1, 1]

    # Deliberately corrupt the already processed file, then temporarily corrupt the new one.
    (processed_file,) = list_data_files(lake.path)
    Path(processed_file).write_bytes(b"?")
    delete_last_commit(progress)
    assert sync() == [1, 1] and table.last_write_no() == 1
    lake.append(create_readings_df(spark, 2))
    (new_file,) = map(Path, list_data_files(lake.path) - {processed_file})
    original_bytes = new_file.read_bytes()
    new_file.write_bytes(b"?")
    with pytest.raises(StreamingQueryException):
        sync()
    assert collect_column(table.read(), "aqi") == [1, 1]
    new_file.write_bytes(original_bytes)
    assert sync() == [1, 1, 2]


def test_incremental_sync_matches_lake_after_full_sync_compaction_and_overwrite(
    spark, lake, table
):
    sync_serving_table(create_readings_df(spark, 99), table)
    for aqi in range(20, 26):
        replace(lake, fold_every=2).append(create_readings_df(spark, aqi))
        if aqi in (20, 22, 25):
            sync_serving_incremental(lake, table)
    assert values(table.read()) == values(flatten_to_serving_rows(lake.read()))
    lake.replace(create_readings_df(spark, 7))
    sync_serving_incremental(lake, table)
    assert collect_column(table.read(), "aqi") == [7]
