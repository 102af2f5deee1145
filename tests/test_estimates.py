"""Tests that compare sketch-based estimates with exact results."""

import math

import numpy as np
import pytest

from sensorlake.operators.trends import active_stations, aqi_percentiles
from tests.brute_force import drop_nulls, group_by
from tests.building import make_dataset_df, collect_records, values


def assert_quantiles_within_rank_error(estimates: dict, aqi_values: list[int]) -> None:
    sorted_values = sorted(aqi_values)
    count = len(aqi_values)
    assert estimates["readings"] == count
    for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
        min_rank = math.floor((quantile - 0.005) * count)
        max_rank = math.ceil((quantile + 0.005) * count)
        assert estimates[name] in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_percentiles_are_within_rank_error_on_edge_case_rows(spark, awkward):
    rows = awkward["serving_readings"]
    rows_by_city = group_by(
        drop_nulls(rows, "city_name", "aqi"), lambda row: row["city_name"]
    )
    actual = collect_records(
        aqi_percentiles(make_dataset_df(spark, "serving_readings", rows))
    )
    assert sorted(estimates["city_name"] for estimates in actual) == sorted(
        rows_by_city
    )
    for estimates in actual:
        assert_quantiles_within_rank_error(
            estimates, [row["aqi"] for row in rows_by_city[estimates["city_name"]]]
        )


def test_percentiles_are_within_rank_error_beyond_sketch_capacity(spark):
    readings_df = spark.range(200_000).selectExpr(
        "'A' AS city_name", "int(id * id % 99991) AS aqi"
    )
    (estimates,) = collect_records(aqi_percentiles(readings_df))
    assert_quantiles_within_rank_error(estimates, list(np.arange(200_000) ** 2 % 99991))


def test_small_distinct_counts_are_exact(spark, awkward):
    valid_rows = drop_nulls(awkward["serving_readings"], "timestamp", "idx")
    rows_by_period = group_by(valid_rows, lambda row: str(row["timestamp"].date())) | {
        "all": valid_rows
    }
    expected = []
    for period, rows in sorted(rows_by_period.items()):
        rows_with_time = drop_nulls(rows, "measurement_time_iso")
        measurements = {
            (row["idx"], row["measurement_time_iso"]) for row in rows_with_time
        }
        expected.append(
            (period, len(rows), len({row["idx"] for row in rows}), len(measurements))
        )
    readings_df = make_dataset_df(
        spark, "serving_readings", awkward["serving_readings"]
    )
    assert values(active_stations(readings_df)) == expected


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(200_000).selectExpr(
        "timestamp_seconds(id) AS timestamp",
        "id % 50000 AS idx",
        "string(id div 100000) AS measurement_time_iso",
    )
    estimates = values(
        active_stations(readings_df), "period", "stations", "measurements"
    )
    assert estimates[-1] == (
        "all",
        pytest.approx(50_000, 0.05),
        pytest.approx(100_000, 0.05),
    )
    with_duplicates_df = active_stations(readings_df.union(readings_df).repartition(3))
    assert values(with_duplicates_df, "period", "stations", "measurements") == estimates
