"""Tests for table storage: atomic writes, upserts and compaction."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorlake.schemas import INT, TEXT, struct_of
from sensorlake.sources.datasets import create_small_df
from sensorlake.sources.folders import Location
from sensorlake.sources.tables import PartitionedTable, KeyedTable, SourceOffset, Table
from tests.building import list_data_files, with_task_failure, values
from tests.comparing import physical_plan

SCHEMA = struct_of(name=TEXT, aqi=INT, sent=INT)
DAY_AND_NAME_PARTITION_EXPRS = {
    "time": "date_add(DATE'2025-03-01', sent)",
    "city_folder": "name",
}


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, list(records), SCHEMA)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, key=["name"])


def test_append_adds_rows_to_latest_overwrite(table, rows):
    assert not table.exists() and values(table.read()) == []
    table.append(rows(("a", 1, 0)))
    table.replace(rows(("b", 2, 0)))
    table.append(rows(("b", 2, 0)))
    assert values(table.read()) == [("b", 2, 0), ("b", 2, 0)]
    assert len(table.superseded_folders()) == 1


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1, 0)))
    with pytest.raises(PySparkException, match="task failed"):
        table.replace(with_task_failure(rows(("b", 2, 0))))
    assert values(table.read()) == [("a", 1, 0)]
    table.append(rows(("c", 3, 0)))
    assert values(table.read()) == [("a", 1, 0), ("c", 3, 0)]


def test_write_failing_validation_is_not_committed(table, rows):
    def reject_write(staged_df):
        raise RuntimeError(f"refused {staged_df.count()} row")

    with pytest.raises(RuntimeError, match="refused 1 row"):
        table.replace(rows(("a", 1, 0)), check=reject_write)
    assert not table.exists()


def test_reader_keeps_snapshot_when_table_is_overwritten_from_it(table, rows):
    table.replace(rows(("a", 1, 0)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("aqi", F.lit(2)))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1, 0)], [("a", 2, 0)])


def test_upsert_keeps_latest_row_per_key_including_nulls(keyed, rows):
    keyed.upsert(rows(("a", 1, 0), ("A", 1, 0)))
    keyed.upsert(rows(("a", None, 0), ("b", 2, 0)))
    assert values(keyed.read(), "name", "aqi") == [("A", 1), ("a", None), ("b", 2)]


def test_upsert_keeps_highest_version_regardless_of_write_order(keyed, rows):
    versioned_table = replace(keyed, version=["sent"])
    versioned_table.upsert(rows(("a", 1, 5), ("a", 2, 9)))
    assert values(versioned_table.read()) == [("a", 2, 9)]
    versioned_table.upsert(rows(("a", 3, 7)))
    assert values(versioned_table.read()) == [("a", 2, 9)]


def test_partitions_without_upserts_are_read_without_shuffle(keyed, rows):
    partitioned_table = replace(
        keyed, key=["name", "sent"], **DAY_AND_NAME_PARTITION_EXPRS
    )
    initial_rows = [("a", 1, 0), ("a", 1, 5), ("a", 1, 9)]
    partitioned_table.replace(rows(*initial_rows))
    partitioned_table.upsert(rows())
    assert values(
        partitioned_table.read()
    ) == initial_rows and "Exchange" not in physical_plan(partitioned_table.read())
    partitioned_table.upsert(rows(("a", 2, 5), ("b", 2, 7)))
    assert values(partitioned_table.read()) == [
        ("a", 1, 0),
        ("a", 1, 9),
        ("a", 2, 5),
        ("b", 2, 7),
    ]


def test_remove_matches_current_rows_without_restoring_older_versions(keyed, rows):
    keyed.upsert(rows(("a", 1, 0), ("b", 1, 0)))
    keyed.upsert(rows(("a", 99, 0)))
    assert keyed.remove(F.col("aqi") >= 50) == 1
    assert values(keyed.read()) == [("b", 1, 0)]
    assert (len(keyed.live_folders()), len(keyed.superseded_folders())) == (1, 2)
    keyed.upsert(rows(("b", 2, 0)))
    assert values(keyed.read()) == [("b", 2, 0)]


def test_small_table_auto_compacts(keyed, rows):
    small_table = replace(keyed, fold_every=3)
    for aqi in range(4):
        small_table.upsert(rows(("a", aqi, 0), (f"new {aqi}", 0, 0)))
    assert len(small_table.live_folders()) == 2
    assert values(small_table.read(), "name", "aqi") == [("a", 3)] + [
        (f"new {i}", 0) for i in range(4)
    ]


def test_table_loads_from_path_and_rejects_key_mismatch(spark, keyed, rows):
    assert KeyedTable.stored_at(spark, keyed.path) is None
    keyed.upsert(rows(("a", 1, 0)))
    assert values(KeyedTable.stored_at(spark, keyed.path).read()) == [("a", 1, 0)]
    with pytest.raises(ValueError, match="another key"):
        replace(keyed, key=["aqi"]).create()


def test_compaction_skips_unmodified_partitions(keyed, rows):
    partitioned_table = replace(
        keyed, key=["name", "sent"], fold_every=2, **DAY_AND_NAME_PARTITION_EXPRS
    )
    partitioned_table.upsert(rows(("a", 0, 0), ("b", 0, 0), ("a", 0, 1)))
    first_day_files = {
        file for file in list_data_files(partitioned_table.path) if "2025-03-01" in file
    }
    for aqi in range(1, 5):
        partitioned_table.upsert(rows(("a", aqi, 1)))
    partitioned_table.compact()
    partitioned_table.free_superseded()
    assert values(partitioned_table.read()) == [("a", 0, 0), ("a", 4, 1), ("b", 0, 0)]
    assert len(
        list_data_files(partitioned_table.path) - first_day_files
    ) == 1 and first_day_files < list_data_files(partitioned_table.path)
    assert partitioned_table.superseded_folders() == []


def test_filesystem_calls_per_write_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    class MetadataOnlyTable(PartitionedTable):
        """Table stub that runs the commit and compaction logic without launching Spark jobs."""

        def _write_files(self, rows, folder, write_no):
            return ["undated"]

        def _scan(self, parts, city_folder=None):
            return empty_df

    calls, empty_df = [], spark.range(0)
    original_init = Location.__init__
    monkeypatch.setattr(
        Location, "__init__", lambda *args: calls.append(args) or original_init(*args)
    )
    monkeypatch.setattr("sensorlake.sources.tables._write_settings", lambda _: {})
    table = MetadataOnlyTable(spark, str(tmp_path), SCHEMA)
    call_counts = []
    for _ in range(300):
        calls.clear()
        table.append(empty_df)
        call_counts.append(len(calls))
    assert call_counts[-1] == call_counts[2] and max(call_counts) < 4 * call_counts[2]
    calls.clear()
    assert len(table.live_folders()) == 1 + 2 + 12 and len(calls) == 3
    assert len(list((tmp_path / "commits").iterdir())) == 16


def test_append_skips_already_committed_source_offset(table, rows):
    for aqi, source_offset in enumerate(
        [
            SourceOffset("x", 0),
            SourceOffset("x", 0),
            SourceOffset("y", 0),
            SourceOffset("x", 1),
        ]
    ):
        table.append(rows(("a", aqi, 0)), source_offset)
    assert values(table.read(), "aqi") == [(0,), (2,), (3,)]


def test_write_retries_after_commit_conflict(table, rows):
    def inject_conflict_once(_):
        if not table.exists():
            table.append(rows(("quick", 1, 0)))

    table.replace(rows(("slow", 2, 0)), check=inject_conflict_once)
    assert values(table.read()) == [("slow", 2, 0)] and table.last_write_no() == 2


def test_cleanup_deletes_only_files_written_by_current_process(
    spark, table, rows, tmp_path
):
    table.replace(rows(("a", 1, 0)))
    copied_table = Table(
        spark, str(shutil.copytree(table.path, tmp_path / "copy")), SCHEMA
    )
    Path(copied_table.path, "stranger.parquet").touch()
    existing_files = list_data_files(copied_table.path)
    original_folders = copied_table.live_folders()
    for aqi in (2, 3):
        copied_table.replace(rows(("a", aqi, 0)))
    assert len(list_data_files(copied_table.path) - existing_files) == 2
    copied_table.free_superseded()
    assert len(
        list_data_files(copied_table.path) - existing_files
    ) == 1 and existing_files < list_data_files(copied_table.path)
    assert copied_table.superseded_folders() == original_folders


def test_superseded_files_are_auto_deleted_after_reader_grace_period(
    table, rows, monkeypatch
):
    monkeypatch.setattr("sensorlake.sources.manifests.READER_GRACE_SECONDS", 0)
    for aqi in range(3):
        table.replace(rows(("a", aqi, 0)))
    assert len(list_data_files(table.path)) == 1 and values(table.read()) == [
        ("a", 2, 0)
    ]


def test_compaction_and_removal_can_run_concurrently_with_upserts(keyed, rows):
    partitioned_table = replace(
        keyed, key=["name", "sent"], fold_every=2, **DAY_AND_NAME_PARTITION_EXPRS
    )
    partitioned_table.upsert(rows(("old", -1, 0), ("a", 0, 0)))
    partitioned_table.upsert(rows(("a", 1, 0)))

    def run_upserts() -> None:
        for aqi in (2, 3, 4):
            partitioned_table.upsert(rows(("a", aqi, 0), ("b", aqi, aqi)))

    with ThreadPoolExecutor() as pool:
        jobs = (
            run_upserts,
            partitioned_table.compact,
            lambda: partitioned_table.remove(F.col("aqi") < 0),
        )
        assert list(pool.map(lambda job: job(), jobs)) == [None, None, 1]
    assert values(partitioned_table.read()) == [
        ("a", 4, 0),
        ("b", 2, 2),
        ("b", 3, 3),
        ("b", 4, 4),
    ]
