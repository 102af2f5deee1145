"""Tests for the hourly-mean models: train/test examples, holdout accuracy and data leakage."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sensorlake.forecasting.hourly_models import (
    backtest_hourly_forecast,
    red_hour_probability,
)
from tests.brute_force import drop_nulls, group_by
from tests.building import (
    time_at,
    collect_column,
    make_dataset_df,
    make_serving_df,
    values,
)

FORECAST_HORIZON = timedelta(hours=6)


def build_train_test_examples(readings: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Return training and final-day test examples as (city, origin hour, mean, target mean)."""
    rows_by_city_hour = group_by(
        drop_nulls(readings, "city_name", "timestamp", "aqi"),
        lambda row: (
            row["city_name"],
            row["timestamp"].replace(minute=0, second=0, microsecond=0),
        ),
    )
    means = {
        key: sum(row["aqi"] for row in rows) / len(rows)
        for key, rows in rows_by_city_hour.items()
    }
    cutoff = max(hour for _, hour in means) - timedelta(hours=24)
    examples = [
        (city, hour, mean, means[city, hour + FORECAST_HORIZON])
        for (city, hour), mean in sorted(means.items())
        if (city, hour + FORECAST_HORIZON) in means
    ]
    return [row for row in examples if row[1] + FORECAST_HORIZON < cutoff], [
        row for row in examples if row[1] >= cutoff
    ]


@pytest.fixture(scope="module")
def sample(samples) -> list[dict]:
    return pq.read_table(samples / "sf0.01" / "serving_readings.parquet").to_pylist()


def test_backtest_beats_persistence_baseline(spark, sample, reported):
    predictions = values(
        backtest_hourly_forecast(make_dataset_df(spark, "serving_readings", sample))
    )
    assert [row[:4] for row in predictions] == build_train_test_examples(sample)[1]
    current, actual, predicted = np.array([row[2:] for row in predictions]).T
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((current - actual) ** 2)
    (mse,) = reported("mean squared error on the final day")
    assert 0 < mse["model"] < mse["persistence"]


def test_classifier_beats_base_rate_baseline(spark, sample):
    train_examples, test_examples = build_train_test_examples(sample)
    predictions = values(
        red_hour_probability(make_dataset_df(spark, "serving_readings", sample))
    )
    assert [row[:3] for row in predictions] == [
        (*example[:2], example[3] >= 100) for example in test_examples
    ]
    is_red, probability = np.array([row[2:] for row in predictions]).T
    base_rate = np.mean([target >= 100 for *_, target in train_examples])
    assert np.mean((probability - is_red) ** 2) < 0.8 * np.mean(
        (base_rate - is_red) ** 2
    )


@pytest.mark.parametrize("predict", [backtest_hourly_forecast, red_hour_probability])
def test_future_readings_do_not_leak_into_earlier_predictions(spark, awkward, predict):
    def predict_through_hour_65(rows: list[dict]) -> list[float]:
        predictions = values(predict(make_dataset_df(spark, "serving_readings", rows)))
        assert [row[:2] for row in predictions] == [
            example[:2] for example in build_train_test_examples(rows)[1]
        ]
        return [row[-1] for row in predictions if row[1] <= time_at(65)]

    rows = drop_nulls(awkward["serving_readings"], "timestamp", "aqi")
    modified_rows = [
        row | {"aqi": 3} if row["timestamp"] >= time_at(66) else row for row in rows
    ]
    original_predictions = predict_through_hour_65(rows)
    assert original_predictions and np.isfinite(original_predictions).all()
    assert predict_through_hour_65(modified_rows) == pytest.approx(
        original_predictions, rel=1e-6
    )


def test_classifier_runs_in_session_with_observed_metrics(spark, awkward):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    readings_df = make_dataset_df(
        spark, "serving_readings", awkward["serving_readings"]
    )
    assert all(
        0 < probability < 1
        for probability in collect_column(
            red_hour_probability(readings_df), "probability"
        )
    )


def test_models_fall_back_to_baselines_without_training_examples(spark):
    readings_df = make_serving_df(spark, [{"aqi": 10 * hour} for hour in range(8)])
    assert collect_column(backtest_hourly_forecast(readings_df), "predicted_aqi") == [
        0,
        10,
    ]
    assert collect_column(red_hour_probability(readings_df), "probability") == [
        0.5,
        0.5,
    ]
