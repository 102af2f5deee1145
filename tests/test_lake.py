"""Tests for lake ingestion, replay, city lookups and file layout."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensorlake.jobs.lake import (
    read_city_history,
    build_partition_report,
    rewrite_lake,
    storage_report,
)
from sensorlake.sources.lake import append_to_lake, lake_table, read_lake
from sensorlake.sources.stores import message_quarantine_table
from sensorlake.streaming.ingest import start_history_ingest, start_lake_replay
from sensorlake.streaming.runs import StreamCheckpoint, await_stream
from tests.awkward import CITIES, INVALID_TIMESTAMPS
from tests.brute_force import group_by
from tests.building import (
    time_at,
    collect_column,
    make_dataset_df,
    delete_last_commit,
    reading,
    collect_records,
    values,
    write_rows,
)

# Synthetic city names that the file system or Spark cannot use as partition directory names.
UNSAFE_PARTITION_VALUES = [
    "x" * 300,
    "x" * 301,
    "nul\x00",
    "__HIVE_DEFAULT_PARTITION__",
    "a._COPYING_",
]


@pytest.fixture(scope="module")
def stored(spark, awkward, tmp_path_factory) -> str:
    """Return the path to a lake of edge-case readings, appended twice so cities have equal-sized files."""
    path = str(tmp_path_factory.mktemp("stored") / "lake")
    for _ in range(2):
        append_to_lake(
            make_dataset_df(spark, "lake_readings", awkward["lake_readings"]), path
        )
    return path


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")


def test_storage_report_matches_files_on_disk(spark, awkward, stored):
    row_counts = Counter(
        row.get("city_name") or None for row in 2 * awkward["lake_readings"]
    )
    total_bytes = sum(file.stat().st_size for file in Path(stored).rglob("*.parquet"))
    expected = set()
    for partition_dir in Path(stored).glob("*/city_key=*"):
        files = list(Path(stored).glob(f"*/{partition_dir.name}/*/*.parquet"))
        (city,) = {
            name or None for name in pq.read_table(files)["city_name"].to_pylist()
        }
        sizes = [file.stat().st_size for file in files]
        expected.add((city, row_counts[city], len(sizes), sum(sizes), total_bytes))
    assert set(values(storage_report(spark, stored))) == expected
    assert len(expected) == len(row_counts)


@pytest.mark.parametrize("city", [*CITIES, "Nowhere", "Marrow*"])
def test_city_lookup_reads_only_matching_partition(spark, awkward, stored, city):
    history_df = read_city_history(spark, stored, city)
    expected = [
        row["aqi"]
        for row in 2 * awkward["lake_readings"]
        if row.get("city_name") == city
    ]
    assert Counter(collect_column(history_df, "aqi")) == Counter(expected)
    assert len({file.split("/")[-3] for file in history_df.inputFiles()}) == bool(
        expected
    )


def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, awkward, stored, tmp_path
):
    def get_partition_key(row: dict) -> tuple:
        fetch_timestamp = row.get("fetch_timestamp")
        return row.get("city_name") or None, (
            None if fetch_timestamp in INVALID_TIMESTAMPS else fetch_timestamp[:10]
        )

    rewrite_lake(spark, stored, str(tmp_path))
    compacted_df = read_lake(spark, str(tmp_path))
    assert Counter(map(str, collect_records(compacted_df))) == Counter(
        map(str, collect_records(read_lake(spark, stored)))
    )
    expected = set()
    for partition_key, rows in group_by(
        2 * awkward["lake_readings"], get_partition_key
    ).items():
        aqi_sum = sum(row.get("aqi") or 0 for row in rows)
        sensor_count = sum(len(row.get("iaqi") or {}) for row in rows)
        expected.add((*partition_key, len(rows), aqi_sum, sensor_count, 1))
    report_df = build_partition_report(spark, str(tmp_path))
    assert (
        set(
            values(
                report_df.withColumn("poll_date", report_df.poll_date.cast("string"))
            )
        )
        == expected
    )


def test_compaction_distributes_duplicate_rows_across_files(spark, lake, tmp_path):
    append_to_lake(
        make_dataset_df(
            spark, "lake_readings", [reading()] * 900 + [reading("B")] * 100
        ),
        lake,
    )
    target_path = str(tmp_path / "compacted")
    rewrite_lake(spark, lake, target_path, rows_per_file=100)
    large, small = values(
        build_partition_report(spark, target_path),
        "city_name",
        "row_count",
        "file_count",
    )
    assert large[:2] == ("A", 900) and 3 < large[2] <= 9
    assert small == ("B", 100, 1)
    assert read_city_history(spark, target_path, "B").count() == 100


def test_in_place_compaction_preserves_query_results(spark, lake):
    for aqi in range(3):
        append_to_lake(
            make_dataset_df(spark, "lake_readings", [reading(aqi=aqi), reading("B")]),
            lake,
        )
    for file_count in (3, 1):
        report = values(
            storage_report(spark, lake), "city_name", "row_count", "file_count"
        )
        assert report == [("A", 3, file_count), ("B", 3, file_count)]
        assert collect_column(read_city_history(spark, lake, "A"), "aqi") == [0, 1, 2]
        lake_table(spark, lake).compact()


def test_ingest_handles_unsafe_city_names_and_extreme_years(spark, log, lake, progress):
    timestamps = [
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59",
        "9999-12-31T23:59:59-05:00",
    ]
    log.add(
        *map(reading, UNSAFE_PARTITION_VALUES),
        *[reading("", time=ts) for ts in timestamps],
    )
    await_stream(start_history_ingest(log.stream(), lake, progress, interval=None))
    expected = [(None, 3), *[(name, 1) for name in sorted(UNSAFE_PARTITION_VALUES)]]
    assert values(storage_report(spark, lake), "city_name", "row_count") == expected
    assert all(
        read_city_history(spark, lake, name).count() == 1
        for name in UNSAFE_PARTITION_VALUES
    )


def test_ingest_is_exactly_once_across_restarts_and_appends_after_checkpoint_reset(
    spark, log, lake, progress
):
    def ingest():
        await_stream(start_history_ingest(log.stream(), lake, progress, interval=None))
        return values(read_lake(spark, lake), "aqi", "city_name")

    log.add(reading("0417", aqi=1), reading("0417", aqi=1), "not JSON")
    initial_rows = ingest()
    assert initial_rows == [(None, None), (1, "0417"), (1, "0417")]
    delete_last_commit(progress)
    log.add(reading("B", aqi=2))
    assert ingest() == [*initial_rows, (2, "B")]

    progress.reset()
    await_stream(
        start_history_ingest(
            log.stream().where("log_offset = 3"), lake, progress, interval=None
        )
    )
    assert collect_column(read_city_history(spark, lake, "B"), "aqi") == [2, 2]


def test_ingest_appends_to_data_from_other_writers(spark, log, lake, tmp_path):
    log.add(reading(aqi=2))
    append_to_lake(make_dataset_df(spark, "lake_readings", [reading(aqi=1)]), lake)
    for name in ("one", "other"):
        await_stream(
            start_history_ingest(
                log.stream(), lake, StreamCheckpoint(spark, f"{tmp_path}/{name}"), None
            )
        )
    assert collect_column(read_lake(spark, lake), "aqi") == [1, 2, 2]


def test_plain_parquet_is_readable_but_requires_import_before_ingest(
    spark, log, lake, progress
):
    write_rows(Path(lake, "old.parquet"), "lake_readings", [reading(), reading("B")])
    assert read_city_history(spark, lake, "B").count() == 1
    with pytest.raises(ValueError, match="import them first"):
        start_history_ingest(log.stream(), lake, progress)


def test_replay_handles_extreme_years_and_matches_city_names_exactly(
    spark, log, lake, progress
):
    existing_rows = [
        reading(None, aqi=1),
        reading("", idx=2, aqi=2),
        reading("417", aqi=3),
    ]
    append_to_lake(make_dataset_df(spark, "lake_readings", existing_rows), lake)
    mistyped_rows = [reading(city, idx=9) for city in (417, True, {"a": 1})]
    extreme_year_rows = [
        reading(time=ts, aqi=4) for ts in ("0001-01-01T00:00:00", "9999-12-31T23:59:59")
    ]
    log.add(
        *mistyped_rows,
        *extreme_year_rows,
        reading("", aqi=5),
        reading("", idx=2),
        reading("true", aqi=6),
    )
    log.add(*extreme_year_rows, reading("417"))
    quarantine = message_quarantine_table(spark, f"{progress.path}-quarantine")
    await_stream(start_lake_replay(log.stream(), lake, quarantine, progress))
    assert collect_column(read_lake(spark, lake), "aqi") == [1, 2, 3, 4, 4, 5, 6]
    assert collect_column(quarantine.read(), "reason") == ["mistyped_city"] * 3


def test_replay_inserts_only_first_message_per_new_key(spark, log, lake, tmp_path):
    log.add(reading(idx=1, aqi=1))
    await_stream(
        start_history_ingest(
            log.stream(), lake, StreamCheckpoint(spark, str(tmp_path / "in")), None
        )
    )
    log.add(
        reading(idx=1, aqi=2),
        reading(idx=2, aqi=3),
        reading(idx=2, aqi=4),
        reading(idx=None),
    )
    log.add(reading(idx=2, aqi=5), reading(time=time_at(-900), aqi=6))
    quarantine = message_quarantine_table(spark, str(tmp_path / "quarantine"))
    for attempt in ("first", "from the start again"):
        checkpoint = StreamCheckpoint(spark, str(tmp_path / attempt))
        await_stream(start_lake_replay(log.stream(), lake, quarantine, checkpoint))
        assert collect_column(read_lake(spark, lake), "aqi") == [1, 3, 6]
        assert values(quarantine.read(), "log_offset", "reason") == [(4, "null_idx")]
