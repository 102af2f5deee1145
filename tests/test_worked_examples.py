"""Tests for catalog queries on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from sensorlake.plans.catalog import get_all_queries
from sensorlake.schemas import HISTORICAL_TOPIC, REALTIME_TOPIC
from tests.building import (
    time_at,
    make_message,
    reading,
    make_response,
    values,
    write_datasets,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a query runner. Serving rows default to city A, sequential IDs and hourly timestamps."""

    def run_query(
        query_name: str, *columns: str, serving: list[dict] = (), **datasets
    ) -> list[tuple]:
        rows = [
            {"row_id": i, "city_name": "A", "timestamp": time_at(i)} | row
            for i, row in enumerate(serving)
        ]
        data_dir = write_datasets(tmp_path, serving_readings=rows, **datasets)
        return values(get_all_queries()[query_name](spark, data_dir), *columns)

    return run_query


def make_log_messages(*payloads, **fields) -> list[dict]:
    return [
        make_message(offset, payload, **fields)
        for offset, payload in enumerate(payloads)
    ]


def make_poll_rows(*hour_aqi_pairs: tuple) -> list[dict]:
    return [{"timestamp": time_at(hour), "aqi": aqi} for hour, aqi in hour_aqi_pairs]


def make_forecast_reading(json_template: str, **fields) -> dict:
    return reading(
        forecast={"daily": json_template.replace("'", '"').replace("#", "2025-03-0")},
        **fields
    )


def test_training_sequences(result):
    series = [{"aqi": 4 * i, "co": 7.0} for i in range(33)]
    series[0]["aqi"] = series[24]["aqi"] = None
    short_series = [{"city_name": "B", "aqi": 0, "co": 7.0}] * 30
    columns = (
        "seq_no",
        "first_row_id",
        "inputs[0]",
        "inputs[23][0] AS last",
        "targets",
    )
    first, second, third = result(
        "training_sequences", *columns, serving=series + short_series
    )
    targets = [i / 32 for i in (23, 25, 26, 27, 28, 29, 30, 31)]
    assert first == (1, 0, [1 / 32, *[0.0] * 10], 23 / 32, targets[:6])
    assert second == (2, 1, [1 / 32, *[0.0] * 10], 23 / 32, targets[1:7])
    assert third == (3, 2, [2 / 32, *[0.0] * 10], 25 / 32, targets[2:])


def test_sequence_split(result):
    rows = (
        [{"city_name": "a"}] * 31
        + [{"city_name": "Z"}] * 35
        + [{"city_name": "few"}] * 30
    )
    assert result("sequence_split", serving=rows) == [
        *[("Z", seq_no, 30 + seq_no, seq_no, "train") for seq_no in (1, 2, 3, 4)],
        ("Z", 5, 35, 5, "val"),
        ("a", 1, 0, 6, "val"),
    ]


def test_inference_windows(result):
    rows = [
        {"aqi": 110, "pm25": 10.0},
        {"aqi": None},
        {"aqi": 35},
        *[{}] * 21,
        {"aqi": 60},
    ]
    rows.append({"city_name": "B", "aqi": 10, "pm25": 30.0})
    assert result(
        "inference_windows", "position", "row_id", "aqi", "pm25", serving=rows
    ) == [
        *[(i, i, 0.25, -0.5) for i in range(1, 24)],
        (24, 24, 0.5, -0.5),
    ]


def test_feature_scaling(result):
    rows = [{"aqi": None}, {"aqi": 30}, {"aqi": 40}, {"city_name": "B"}]
    actual = result(
        "feature_scaling", "row_id", "aqi", "pm25", "aqi_restored", serving=rows
    )
    assert actual == [(0, 0.75, 0, 30), (1, 0.75, 0, 30), (2, 1, 0, 40), (3, 0, 0, 0)]


def test_hourly_feature_grid(result):
    rows = make_poll_rows((0, None), (1, 10), (1.5, 21), (3, 7))
    actual = result(
        "hourly_feature_grid", "window_start", "readings", "aqi", "co", serving=rows
    )
    expected_metrics = [(1, 15.5), (2, 15.5), (0, 15.5), (1, 7)]
    assert actual == [
        (time_at(hour), *metrics, 0) for hour, metrics in enumerate(expected_metrics)
    ]


def test_forecast_eligibility(result):
    rows = (
        make_poll_rows(*[(i / 10, None) for i in range(32)]) + [{"city_name": "a"}] * 23
    )
    cities = [{"city_name": "A"}, {"city_name": "C"}]
    assert result("forecast_eligibility", serving=rows, cities=cities) == [
        ("A", True, 32, 4, 2, "ok"),
        ("C", True, 0, 0, 0, "no_data"),
        ("a", False, 23, 23, 0, "too_few_rows"),
    ]


def test_persistence_backtest(result):
    actual = result("persistence_backtest", serving=[{"aqi": 3 * i} for i in range(32)])
    assert actual == [
        ("A", step, 2, 3 * step, 3 * step, -3 * step) for step in range(1, 7)
    ]


def test_lambda_hourly_merge(result):
    lake_rows = [
        reading(aqi=10),
        reading(aqi=None),
        reading(time=time_at(1, 30)),
        reading(None, time=time_at(9)),
    ]
    messages = make_log_messages(
        *[
            reading(time=time_at(hour), aqi=aqi)
            for hour, aqi in ((0, 99), (1, 5), (1, "-"))
        ]
    )
    assert result(
        "lambda_hourly_merge", lake_readings=lake_rows, message_log=messages
    ) == [
        ("A", time_at(0), "batch", 10.0, 10, 2),
        ("A", time_at(1), "speed", 5.0, 5, 2),
    ]


def test_city_comparison_and_recent_rows(result):
    hour_aqi_pairs = [(0, 10), (0, "-"), (0, "-"), (1, 30), (1, 50), (2, 40)]
    messages = make_log_messages(
        *[reading(time=time_at(hour), aqi=aqi) for hour, aqi in hour_aqi_pairs],
        reading("B", aqi=1.5)
    )
    assert result("city_comparison", message_log=messages) == [
        ("A", 3, 6, 50, 10, 32.5, time_at(1)),
        ("B", 1, 1, None, None, None, None),
    ]
    assert result("recent_windows_per_city", message_log=messages)[:3] == [
        ("A", 1, time_at(2), 40.0, 40, 1),
        ("A", 2, time_at(1), 40.0, 50, 2),
        ("A", 3, time_at(0), 10.0, 10, 3),
    ]
    recent_readings = result(
        "recent_readings_per_city", "city_name", "position", "aqi", message_log=messages
    )
    assert recent_readings == [
        ("A", 1, 40),
        ("A", 2, 50),
        ("A", 3, None),
        ("B", 1, None),
    ]


def test_station_city_assignment(result):
    bounds_by_city = {
        "west": "0,0,2,2",
        "east": "3, 4, 1, 2",
        "broken": "0,0,9",
        "none": None,
    }
    cities = [
        {"city_name": name, "bounds": bounds} for name, bounds in bounds_by_city.items()
    ]
    coordinates = [(0.0, 0.0), (1.5, 2.0), (3.001, 3.0), (None, 1.0)]
    stations = [
        {"uid": uid, "lat": lat, "lon": lon}
        for uid, (lat, lon) in enumerate(coordinates)
    ]
    columns = ("uid", "city_name", "box_count")
    actual = result(
        "station_city_assignment", *columns, cities=cities, stations=stations
    )
    assert actual == [
        (0, "west", 1),
        (1, "east", 2),
        (1, "west", 2),
        (2, None, 0),
        (3, None, 0),
    ]


def test_station_history(result):
    names = ["old", "old", "typo", None, "old"]
    rows = [
        {"idx": 7, "station_name": name, "latitude": 1.0, "longitude": 2.0}
        for name in names
    ]
    rows.append(
        rows[0] | {"timestamp": time_at(2), "station_name": "new", "city_name": "B"}
    )
    assert result("station_history", serving=rows) == [
        (7, 1, "old", 1.0, 2.0, time_at(0), time_at(2), 2),
        (7, 2, "new", 1.0, 2.0, time_at(2), time_at(4), 1),
        (7, 3, "old", 1.0, 2.0, time_at(4), None, 1),
    ]


def test_polling_gaps(result):
    polls = [(0, 1), (1, 2), (2, None), (50, 1), (50, 1), (50, 2), (51, 2), (52, 3)]
    rows = [{"timestamp": time_at(hour), "idx": idx} for hour, idx in polls]
    rows.append({"city_name": "B", "timestamp": time_at(9), "idx": 1})
    actual = result("polling_gaps", serving=rows)
    assert actual == [
        ("A", 1, time_at(0), time_at(50), 2),
        ("A", 2, time_at(1), time_at(50), 1),
    ]


def test_station_outliers(result):
    rows = make_poll_rows(
        (0, 10), (0, 12), (0, 14), (0, 24), (1, 7), (1, 7), (1, 12), (2, 1), (2, 900)
    )
    assert result("station_outliers", serving=rows) == [
        (3, "A", time_at(0), None, 24, 13.0, 2.0)
    ]


def test_distinct_measurements_and_station_freshness(result):
    measurement_times = [
        "2025-03-01T01:00:00+01:00",
        "2025-03-01T00:00:00Z",
        "2025-03-01T01:30:00Z",
    ]
    rows = [
        {"idx": 1, "aqi": i, "measurement_time_iso": iso_time}
        for i, iso_time in enumerate(measurement_times)
    ]
    assert result("distinct_measurements", serving=rows) == [
        (1, time_at(0), 2, 2, time_at(0), time_at(1), 1, None, True),
        (1, time_at(1.5), 1, 1, time_at(2), time_at(2), 2, None, False),
    ]
    assert result("station_freshness", serving=rows) == [
        (1, 3, 1800, 3600, time_at(2), time_at(1.5), 1800)
    ]


def test_issued_forecasts(result):
    forecast_values = [
        (30, time_at(2.3), time_at(0.5)),
        (10, time_at(2.8), time_at(1)),
        (9, time_at(5), time_at(3)),
        (1, time_at(2), None),
    ]
    forecasts = [
        {
            "id": i,
            "city": "A",
            "aqi": aqi,
            "timestamp": target_time,
            "created_at": created_at,
        }
        for i, (aqi, target_time, created_at) in enumerate(forecast_values)
    ]
    observed = make_poll_rows((2, 10), (2.9, 22))
    accuracy = result("forecast_accuracy", issued_forecasts=forecasts, serving=observed)
    assert accuracy == [("A", 2, 3, 2, 10.0, pytest.approx(116**0.5), 4.0)]
    assert result("current_forecast_view", issued_forecasts=forecasts) == [
        ("A", time_at(2), 1, 10, time_at(1), 3, 29),
        ("A", time_at(5), 2, 9, time_at(3), 1, 0),
    ]
    summary = result("forecast_city_summary", issued_forecasts=forecasts)
    assert summary == [("A", 4, time_at(2), time_at(5), 4)]
    latest_forecasts = result(
        "latest_forecasts", "position", "id", issued_forecasts=forecasts
    )
    assert latest_forecasts == [(1, 2), (2, 1), (3, 0), (4, 3)]


def test_provider_outlook_rows(result):
    # The duplicate key and the malformed JSON payloads are synthetic.
    invalid_types_json = (
        "{'o3': [{'day': '#2', 'avg': 5, 'max': '8'}, {'day': '#3', 'avg': 1.5}, 7]}"
    )
    lake_rows = [
        make_forecast_reading(
            "{'o3': [{'day': '#2', 'avg': 9}, {'day': '#3', 'avg': 4, 'min': 1, 'min': 1}]}"
        ),
        make_forecast_reading(invalid_types_json, time=time_at(1)),
        make_forecast_reading(
            "{'o3': [{'day': '#2', 'avg': 99}]}, 'x': 1", time=time_at(2)
        ),
    ]
    assert result("provider_outlook_rows", lake_readings=lake_rows) == [
        (1, "o3", date(2025, 3, 2), time_at(1), 5, None, None),
        (1, "o3", date(2025, 3, 3), time_at(0), 4, None, 1),
    ]


def test_provider_outlook_accuracy(result):
    daily_json = "{'pm25': [{'day': '#1', 'avg': 3}, {'day': '#2', 'avg': 9}, {'day': '#3', 'avg': 1}]}"
    next_day_reading = make_forecast_reading(
        daily_json, time=time_at(24), iaqi={"pm25": {"v": 7}}
    )
    lake_rows = [
        make_forecast_reading(daily_json),
        make_forecast_reading(daily_json, idx=2),
        next_day_reading,
    ]
    assert result("provider_outlook_accuracy", lake_readings=lake_rows) == [
        ("A", 0, 2, 2, 1.5, 0.5),
        ("A", 1, 2, 1, 2.0, 2.0),
        ("A", 2, 1, 0, None, None),
    ]


def test_sensor_completeness_and_attribution_coverage(result):
    duplicate_attributions = [
        {"name": "agency", "url": "a"},
        {"name": "agency", "url": "b"},
    ]
    lake_rows = [
        reading(attributions=duplicate_attributions),
        reading(time=time_at(1), iaqi={"dew": {"v": None}}),
    ]
    assert result("sensor_completeness", lake_readings=lake_rows) == [
        ("A", "dew", 0, 0.0, None, None, None, False),
        ("A", "pm25", 1, 0.5, 4.0, 4.0, 4.0, True),
    ]
    assert result("attribution_coverage", lake_readings=lake_rows) == [
        ("agency", 1, 1, 1, time_at(0))
    ]


def test_poll_cycle_report(result):
    responses = [
        make_response(1, reading()),
        make_response(2, reading(), http_status=None, body=None),
        make_response(3, reading(), station_uid=2, http_status=500),
        make_response(4, reading("B")),
    ]
    actual = result("poll_cycle_report", feed_responses=responses)
    assert actual == [(time_at(), "A", 2, 3, 1, 1), (time_at(), "B", 1, 1, 1, 0)]


def test_message_log_health_reports(result):
    payload = reading(time=time_at(0, 50))
    messages = [
        make_message(2 * i, payload, logged_at=time_at(0, minute))
        for i, minute in enumerate((56, 69, 70))
    ]
    messages.append(make_message(7, None, topic=HISTORICAL_TOPIC, logged_at=time_at(3)))
    delays = result("arrival_delay_report", message_log=messages)
    assert delays == [(REALTIME_TOPIC, time_at(0), 3, 900.0, 1200.0, 1)]
    mismatches = result("topic_reconciliation", message_log=messages)
    assert mismatches == [("A", time_at(0, 50), "s1", 0, 3, "missing_historical")]
    columns = ("messages", "first_offset", "end_offset", "missing_offsets")
    assert result("topic_offset_report", *columns, message_log=messages) == [
        (1, 7, 8, 0),
        (3, 0, 5, 2),
    ]


def test_trends(result):
    rows = make_poll_rows((0, 90), (0.5, 110), (1, 130), (2, 99), (23, 100), (25, 120))
    assert result("pollution_episodes", serving=rows) == [
        ("A", time_at(0), time_at(2), 2, 130.0, time_at(1)),
        ("A", time_at(23), time_at(24), 1, 100.0, time_at(23)),
        ("A", time_at(25), time_at(26), 1, 120.0, time_at(25)),
    ]
    assert result("rolling_day_aqi", serving=rows)[-2:] == [
        ("A", time_at(23), 5, 105.8, 130, 4),
        ("A", time_at(25), 3, pytest.approx(319 / 3), 120, 3),
    ]
    assert result("daily_city_rollup", serving=rows) == [
        ("A", date(2025, 3, 1), 5, 0, 105.8, 90, 130, None, None),
        ("A", date(2025, 3, 2), 1, 0, 120.0, 120, 120, None, None),
    ]


def test_dashboard_panels(result):
    rows = make_poll_rows((0, 49), (24, 50), (24, 100), (1, 99))
    rows = [row | {"station_name": "s", "pm25": 2.0 * i} for i, row in enumerate(rows)]
    assert result("latest_reading_per_city", serving=rows) == [
        ("A", 2, time_at(24), "s", 100, 4.0)
    ]
    latest_readings = result("newest_readings", "position", "row_id", serving=rows)
    assert latest_readings == [(1, 2), (2, 1), (3, 3), (4, 0)]
    assert result("station_latest_board", "aqi", "band", serving=rows) == [(100, "red")]
    band_counts = result("aqi_band_counts", "band", "readings", "share", serving=rows)
    assert band_counts == [("green", 1, 0.25), ("red", 1, 0.25), ("yellow", 2, 0.5)]
    assert result("pm25_hour_heatmap", serving=rows) == [
        ("A", 0, 3, 2.0),
        ("A", 1, 1, 6.0),
    ]
