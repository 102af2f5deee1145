"""Tests for station identity groups and clustering against pure Python reference results."""

from datetime import datetime
from random import Random

import numpy as np
import pytest

from sensorlake.operators.geo import find_invalid_bounds
from sensorlake.operators.identity import build_identity_groups
from sensorlake.operators.profiles import cluster_profiles, build_daily_profiles
from tests.brute_force import drop_nulls, group_by
from tests.building import (
    time_at,
    collect_column,
    make_dataset_df,
    make_serving_df,
    values,
)


def make_station_day_readings(idx: int, aqi_by_slot) -> list[dict]:
    return [
        {
            "idx": idx,
            "aqi": int(aqi),
            "measurement_time": str(time_at(3 * slot + idx % 3)),
        }
        for slot, aqi in enumerate(aqi_by_slot)
    ]


def test_long_chain_of_shared_urls_forms_one_identity_group(spark):
    station_ids = Random(1).sample(range(-100, 100), 200)
    linked = [
        (idx, f"page {position + offset}")
        for position, idx in enumerate(station_ids)
        for offset in (0, 1)
    ]
    unlinked = [(500, ""), (501, ""), (502, None), (503, None), (None, "page 3")]
    readings_df = make_serving_df(
        spark, [{"idx": idx, "station_url": url} for idx, url in linked + unlinked]
    )
    expected = [(idx, -100, 200, 201) for idx in range(-100, 100)]
    assert values(build_identity_groups(readings_df)) == expected + [
        (idx, idx, 1, 0) for idx in range(500, 504)
    ]


def test_profiles_are_slot_means_normalized_by_their_average(spark, awkward):
    rows = (
        awkward["serving_readings"]
        + make_station_day_readings(90, [1] * 7)
        + make_station_day_readings(91, [-1, 1] * 4)
    )
    non_null_rows = drop_nulls(rows, "idx", "aqi", "measurement_time")
    valid_rows = [row for row in non_null_rows if row["measurement_time"] != "soon"]
    expected = {}
    for idx, station_rows in group_by(valid_rows, lambda row: row["idx"]).items():
        rows_by_slot = group_by(
            station_rows,
            lambda row: datetime.fromisoformat(row["measurement_time"]).hour // 3,
        )
        slot_means = np.array(
            [
                np.mean([row["aqi"] for row in rows_by_slot[slot]])
                for slot in sorted(rows_by_slot)
            ]
        )
        if len(slot_means) == 8 and slot_means.mean() != 0:
            expected[idx] = pytest.approx(list(slot_means / slot_means.mean()))
    assert dict(values(build_daily_profiles(make_serving_df(spark, rows)))) == expected
    assert sorted(expected) == list(range(12))


def test_clustering_converges_with_ordered_deterministic_labels(spark):
    daily_aqi = np.random.default_rng(2).integers(20, 200, (150, 8))
    readings_df = make_serving_df(
        spark,
        [
            row
            for idx, day in enumerate(daily_aqi)
            for row in make_station_day_readings(idx, day)
        ],
    )
    actual = values(cluster_profiles(build_daily_profiles(readings_df)))
    _, profiles, labels, distances = map(np.array, zip(*actual))
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(actual)), labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    reclustered_df = cluster_profiles(build_daily_profiles(readings_df).repartition(5))
    assert values(reclustered_df, "idx", "cluster") == list(enumerate(labels))


def test_identical_profiles_share_cluster_and_outliers_get_separate_clusters(spark):
    daily_aqi = [[5] * 8] * 40 + [[1, 9] * 4, [9, 1] * 4]
    readings_df = make_serving_df(
        spark,
        [
            row
            for idx, day in enumerate(daily_aqi)
            for row in make_station_day_readings(idx, day)
        ],
    )
    clustered_df = cluster_profiles(build_daily_profiles(readings_df))
    assert collect_column(clustered_df, "cluster") == [0] * 40 + [1, 2]


def test_reports_cities_with_invalid_bounding_boxes(spark, awkward):
    cities_df = make_dataset_df(spark, "cities", awkward["cities"])
    assert collect_column(find_invalid_bounds(cities_df), "bounds") == [
        None,
        "1,2,3",
        "a,b,c,d",
    ]
