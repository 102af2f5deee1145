"""Tests that streaming monitors preserve state across micro-batches and crashes."""

import numpy as np
from sensorlake.sources import stores
from sensorlake.streaming import monitors
from sensorlake.streaming.runs import await_stream
from tests.building import time_at, delete_last_commit, reading, values


def test_city_gauge_reflects_only_latest_poll(spark, log, progress, tmp_path):
    gauges = stores.gauge_table(spark, str(tmp_path / "gauges"))

    def process_batch(*payloads):
        log.add(*payloads)
        await_stream(monitors.start_city_gauge(log.stream(), gauges, progress))
        return values(gauges.read())

    other_city = ("B", time_at(0), 1, None, None, "unknown")
    initial_rows = process_batch(
        reading("A", "y", time_at(1), aqi=10), reading("B", aqi="-")
    )
    assert initial_rows == [("A", time_at(1), 1, 10.0, "y", "green"), other_city]
    delete_last_commit(progress)
    updated_reading = reading("A", "y", time_at(1), aqi=50)
    new_station_reading = reading("A", "x", time_at(1), aqi=50)
    late_reading = reading("A", "z", time_at(0), aqi=400)
    assert process_batch(updated_reading, new_station_reading, late_reading) == [
        ("A", time_at(1), 2, 50.0, "x", "yellow"),
        other_city,
    ]
    newer_reading = reading("A", "z", time_at(2), aqi=100)
    assert process_batch(newer_reading) == [
        ("A", time_at(2), 1, 100.0, "z", "red"),
        other_city,
    ]


def test_each_band_change_is_recorded_once_across_batches(
    spark, log, progress, tmp_path
):
    events = stores.band_change_table(spark, str(tmp_path / "events"))
    log.add(
        reading(time=time_at(1), aqi=50),
        reading(time=time_at(0), aqi=49),
        reading(idx=2, aqi=100),
    )
    await_stream(monitors.start_band_changes(log.stream(), events, progress))
    delete_last_commit(progress)
    log.add(
        reading(time=time_at(2), aqi=99),
        reading(time=time_at(3), aqi="-"),
        reading(idx=2, aqi=0),
    )
    log.add(
        reading(time=time_at(900), aqi=100), reading(time=time_at(900), idx=2, aqi=0)
    )
    await_stream(monitors.start_band_changes(log.stream(), events, progress))
    assert values(events.read()) == [
        (1, time_at(1), "green", "yellow", 50),
        (1, time_at(900), "yellow", "red", 100),
        (2, time_at(900), "red", "green", 0),
    ]
