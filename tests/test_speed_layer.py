"""Tests for speed layer tables across micro-batches, restarts, failures and checkpoint resets."""

import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.functions.times import timestamp_literal
from sensorlake.jobs.lookups import city_panel
from sensorlake.jobs.retention import expire_readings
from sensorlake.operators.messages import parse_keyed_readings
from sensorlake.streaming import speed
from sensorlake.streaming.runs import (
    ZERO_INTERVAL,
    StreamCheckpoint,
    await_stream,
    run_streams,
)
from tests.building import (
    START,
    time_at,
    collect_column,
    with_task_failure,
    delete_last_commit,
    reading,
    values,
)


@pytest.fixture
def tables(spark, tmp_path) -> speed.SpeedTables:
    return speed.speed_tables(spark, str(tmp_path))


def collect_hourly_metrics(tables: speed.SpeedTables) -> list[tuple]:
    return values(
        tables.hourly_metrics.read(), "hour(window_start)", "avg_aqi", "record_count"
    )


def test_upsert_keeps_latest_message_by_arrival_time_across_batches(
    log, tables, progress
):
    def upsert_and_collect():
        sinks = tables.latest_readings, tables.quarantine
        await_stream(speed.start_latest_readings(log.stream(), *sinks, progress))
        return values(tables.latest_readings.read(), "station_name", "aqi", "pm25")

    log.add(
        reading(aqi=1),
        reading(aqi=2, iaqi={}),
        reading(station=None),
        logged_at=time_at(5),
    )
    assert upsert_and_collect() == [("s1", 2, None)]
    delete_last_commit(progress)
    log.add(
        reading(aqi=3),
        reading(station="S1", time=time_at(-900), aqi=4),
        logged_at=time_at(4),
    )
    assert upsert_and_collect() == [("S1", 4, 4.0), ("s1", 2, None)]
    assert collect_column(tables.quarantine.read(), "reason") == ["null_station"]


@pytest.mark.parametrize("restarting", [False, True])
def test_watermark_closes_hourly_window_ten_minutes_after_end(
    spark, log, tables, progress, restarting
):
    null_city_reading = reading(None, time=time_at(9))
    batches = [
        [
            reading(time=time_at(0, 10), aqi=1),
            reading(time=time_at(1, 9.99), aqi=9),
            null_city_reading,
        ],
        [reading(time=time_at(0, 20), aqi=3), reading(time=time_at(1, 10), aqi=9)],
        [reading(time=time_at(0, 30), aqi=70), reading(time=time_at(1), aqi=6)],
    ]
    for batch in batches:
        log.add(*batch)
        if restarting or batch is batches[-1]:
            await_stream(
                speed.start_hourly_metrics(
                    log.stream(), tables.hourly_metrics, progress
                )
            )
    assert collect_hourly_metrics(tables) == [(0, 2.0, 2), (1, 8.0, 3)]
    state_df = spark.read.format("statestore").load(progress.checkpoint)
    assert collect_column(state_df, "key.window.start") == [time_at(1)]


def test_replayed_batch_is_not_double_counted(log, tables, progress):
    for aqi in (10, 30):
        log.add(reading(aqi=aqi), reading(aqi="-"))
        await_stream(
            speed.start_hourly_metrics(log.stream(), tables.hourly_metrics, progress)
        )
        delete_last_commit(progress)
    assert collect_hourly_metrics(tables) == [(0, 20.0, 4)]


def test_writes_after_checkpoint_reset_overwrite_rows_from_higher_batch_ids(
    log, tables, progress
):
    log.add(reading(aqi=10))
    log.add(reading(aqi=20), reading(time=time_at(1), aqi=5))
    await_stream(
        speed.start_hourly_metrics(log.stream(), tables.hourly_metrics, progress)
    )
    assert progress.reset() == 2
    first_message_df = log.stream().where("log_offset = 0")
    await_stream(
        speed.start_hourly_metrics(first_message_df, tables.hourly_metrics, progress)
    )
    assert collect_hourly_metrics(tables) == [(0, 10.0, 1), (1, 5.0, 1)]


def test_replay_is_idempotent(log, tables, tmp_path):
    log.add(reading(aqi=1), reading(time=time_at(2), aqi=2), logged_at=time_at(2))
    log.add(reading(aqi=70), reading(time=time_at(2), aqi=4), logged_at=time_at(3))
    for _ in range(2):
        speed.replay_by_arrival_hour(
            log.stored.read(), tables.hourly_metrics, str(tmp_path / "work")
        )
        assert collect_hourly_metrics(tables) == [(0, 1.0, 1), (2, 3.0, 2)]


def test_stream_failure_stops_other_stream(spark, log, tables, tmp_path):
    log.add(reading())
    healthy_stream, _ = speed.build_speed_layer_streams(
        log.stream(), tables, str(tmp_path / "a"), ZERO_INTERVAL
    )
    _, failing_stream = speed.build_speed_layer_streams(
        with_task_failure(log.stream()), tables, str(tmp_path / "b"), ZERO_INTERVAL
    )
    with pytest.raises(StreamingQueryException, match="task failed"):
        run_streams(healthy_stream, failing_stream)
    assert not spark.streams.active


def test_restart_without_new_messages_writes_nothing(spark, log, tables, tmp_path):
    log.add(reading())
    for _ in range(2):
        run_streams(
            *speed.build_speed_layer_streams(
                log.stream(), tables, str(tmp_path / "progress")
            )
        )
        assert (
            tables.latest_readings.last_write_no()
            == tables.hourly_metrics.last_write_no()
            == 1
        )
    assert len(StreamCheckpoint.recorded_under(spark, str(tmp_path / "progress"))) == 2


def test_rewriting_key_refreshes_ttl(log, tables):
    log.add(
        reading(station="renewed", aqi=1), reading(station="expired"), logged_at=START
    )
    log.add(reading(station="renewed", aqi=2), logged_at=time_at(0, 1))
    table = tables.latest_readings
    table.upsert(parse_keyed_readings(log.stored.read()))
    assert values(
        expire_readings(table, timestamp_literal(time_at(3)), hours_to_live=3)
    ) == [("A", 1, 1, START)]
    assert values(table.versions(), "station_name", "aqi") == [("renewed", 2)]


def test_city_lookup_scans_only_matching_bucket(log, tables, tmp_path):
    log.add(
        *[
            reading(city, time=time_at(hour), aqi=hour)
            for city in "ABCDEFGH"
            for hour in (1, 25)
        ]
    )
    log.add(
        reading(time=time_at(25), aqi=35),
        reading(station="s0", time=time_at(25), aqi="-"),
    )
    run_streams(
        *speed.build_speed_layer_streams(
            log.stream(), tables, str(tmp_path / "progress")
        )
    )
    panel_df = city_panel(
        tables.latest_readings, tables.hourly_metrics, "A", readings=2
    )
    assert values(panel_df) == [
        ("hourly_metrics", 1, time_at(25), None, None, None, 30.0, 35, 3),
        ("hourly_metrics", 2, time_at(1), None, None, None, 1.0, 1, 1),
        ("latest_readings", 1, time_at(25), "s0", None, 4.0, None, None, None),
        ("latest_readings", 2, time_at(25), "s1", 35, 4.0, None, None, None),
    ]
    input_files = (panel_df.inputFiles(), tables.latest_readings.read().inputFiles())
    scanned_buckets, all_buckets = (
        {file.split("/")[-3] for file in files} for files in input_files
    )
    assert len(scanned_buckets) == 1 < len(all_buckets)
    assert city_panel(
        tables.latest_readings, tables.hourly_metrics, "Nowhere"
    ).isEmpty()
