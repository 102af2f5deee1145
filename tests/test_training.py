"""Tests for forecasting models: training data, validation error, gradients and memory usage."""

import math
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorlake.forecasting import lstm
from sensorlake.plans.forecasts import (
    forecast_lstm_train,
    forecast_model_train,
    hourly_model_train,
)
from sensorlake.schemas import FEATURES, HORIZON, WINDOW
from tests.brute_force import build_aqi_sequences
from tests.building import time_at, make_serving_df, values, write_datasets


def make_periodic_readings(cities: str, hours: int) -> list[dict]:
    """Generate readings on a 24-hour sine wave per city, with some nulls and duplicate rows."""
    rows = []
    for city_index, city in enumerate(cities):
        for hour in range(hours):
            aqi = round(
                100
                + 10 * city_index
                + 60 * math.sin(2 * math.pi * (hour + 5 * city_index) / 24)
            )
            row = {
                "city_name": city,
                "timestamp": time_at(hour),
                "aqi": aqi,
                "pm25": aqi / 2,
            }
            rows += [row | {"pm25": None} if hour % 7 == 0 else row] * (
                1 + (hour % 97 == 0)
            )
    rows += [{"city_name": None, "aqi": 999}, {"timestamp": None, "aqi": 999}]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def assert_beats_baselines(validation_df, readings: list[dict]) -> None:
    sequences = build_aqi_sequences(readings)
    train_sequences, val_sequences = np.split(
        sequences, [len(sequences) - math.ceil(len(sequences) / 5)]
    )
    results_by_key = {
        (city, seq_no): steps for city, seq_no, *steps in values(validation_df)
    }
    assert validation_df.count() == len(val_sequences)
    actual, predicted = np.swapaxes(
        [results_by_key[sequence["key"]] for sequence in val_sequences], 0, 1
    )
    assert actual.tolist() == [sequence["targets"] for sequence in val_sequences]
    persistence_baseline = np.array([[sequence["last"]] for sequence in val_sequences])
    mean_baseline = np.mean([sequence["targets"] for sequence in train_sequences])
    for baseline in (persistence_baseline, mean_baseline):
        assert np.mean((predicted - actual) ** 2) < np.mean((baseline - actual) ** 2)


def test_linear_model_beats_baselines_on_sample_data(spark, samples):
    readings = pq.read_table(
        samples / "sf0.01" / "serving_readings.parquet"
    ).to_pylist()
    assert_beats_baselines(
        forecast_model_train(spark, str(samples / "sf0.01")), readings
    )


def test_lstm_beats_baselines_on_sample_data(spark, samples, reported):
    readings = pq.read_table(
        samples / "sf0.01" / "serving_readings.parquet"
    ).to_pylist()
    validation_df = forecast_lstm_train(spark, str(samples / "sf0.01"))
    assert_beats_baselines(validation_df, readings)
    _, _, actual, predicted = zip(*values(validation_df))
    (metrics,) = reported("validation error of the lstm model")
    assert metrics["mse"] == pytest.approx(np.mean(np.subtract(actual, predicted) ** 2))
    assert metrics["validation_sequences"] == len(actual)


def test_hourly_model_beats_persistence_on_observed_hours(spark, tmp_path):
    rows = [
        row
        for row in make_periodic_readings("AB", hours=230)
        if row.get("timestamp") != time_at(220)
    ]
    aqi_by_city_hour = {
        (row.get("city_name"), row.get("timestamp")): row["aqi"] for row in rows
    }
    validation_rows = values(
        hourly_model_train(spark, write_datasets(tmp_path, serving_readings=rows))
    )
    model_errors, persistence_errors = [], []
    for city, seq_no, actual, predicted in validation_rows:
        last_input, *expected_targets = (
            aqi_by_city_hour.get((city, time_at(seq_no + WINDOW - 2 + step)))
            for step in range(7)
        )
        assert actual == expected_targets
        model_errors += [
            abs(target - prediction)
            for target, prediction in zip(actual, predicted)
            if target and last_input
        ]
        persistence_errors += [
            abs(target - last_input) for target in actual if target and last_input
        ]
    assert sum(row[2].count(None) for row in validation_rows) == 2 * HORIZON
    assert np.mean(model_errors) < 0.2 * np.mean(persistence_errors)


def test_edge_case_rows_produce_correct_targets_and_finite_forecasts(
    spark, awkward, awkward_dir
):
    sequences = build_aqi_sequences(awkward["serving_readings"])
    val_sequences = sequences[-math.ceil(len(sequences) / 5) :]
    validation_rows = values(forecast_model_train(spark, awkward_dir))
    assert [row[:3] for row in validation_rows] == sorted(
        (*sequence["key"], sequence["targets"]) for sequence in val_sequences
    )
    assert np.isfinite([predicted for *_, predicted in validation_rows]).all()


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.random((3, WINDOW, len(FEATURES)))
    targets = rng.random((3, HORIZON))
    weights = lstm.init_weights(seed=0)
    grads = lstm.gradient(weights, windows, targets, kept=np.ones(1))
    for name, grad in grads.items():
        delta = 0.005 * rng.standard_normal(grad.shape)
        loss_plus, loss_minus = (
            np.mean((lstm.predict(weights | {name: perturbed}, windows) - targets) ** 2)
            for perturbed in (weights[name] + delta, weights[name] - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(grad * delta), rel=0.02
        )


def test_reused_buffers_do_not_leak_state_between_batches():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(seed=0)
    network = lstm._LSTMNetwork(5, float)
    for _ in range(3):
        batch = rng.random((5, WINDOW, len(FEATURES))), rng.random((5, HORIZON))
        dropout_mask = (rng.random((WINDOW, 64, 5)) >= 0.2) / 0.8
        reused_grads, fresh_grads = (
            grad_fn(weights, *batch, dropout_mask)
            for grad_fn in (network.gradient, lstm.gradient)
        )
        assert all(
            np.array_equal(reused_grads[name], fresh_grads[name]) for name in weights
        )


def test_prediction_peak_memory_is_below_input_size():
    windows = np.random.default_rng(0).random((4001, WINDOW, len(FEATURES)))
    weights = lstm.init_weights(seed=0)
    tracemalloc.start()
    try:
        predicted = lstm.predict(weights, windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < windows.nbytes
    assert predicted[::1000] == pytest.approx(
        lstm.predict(weights, windows[::1000]), abs=1e-6
    )
