"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlake.schemas import DATASETS, REALTIME_TOPIC
from sensorlake.sources.log import ParquetLog
from sensorlake.streaming.runs import StreamCheckpoint

START = datetime(2025, 3, 1)


def time_at(hours: float = 0, minutes: float = 0) -> datetime:
    return START + timedelta(hours=hours, minutes=minutes)


def reading(
    city="A", station="s1", time: datetime | str | None = START, **fields
) -> dict:
    """Build a nested reading, which can also be used as a message payload."""
    return {
        "fetch_timestamp": time.isoformat() if isinstance(time, datetime) else time,
        "city_name": city,
        "idx": 1,
        "aqi": 10,
        "dominentpol": "pm25",
        "city": {"name": station, "geo": [1.5, 2.5], "url": "page", "location": ""},
        "time": {
            "s": "2025-03-01 01:00:00",
            "tz": "+01:00",
            "v": 5,
            "iso": "2025-03-01T00:00:00Z",
        },
        "iaqi": {"pm25": {"v": 4.0}},
        "attributions": [],
        "forecast": {},
        **fields,
    }


def make_response(response_id: int, nested_reading: dict, **fields) -> dict:
    """Build the provider response that the poller would parse into ``nested_reading``."""
    poll_metadata = {
        name: nested_reading[name] for name in ("fetch_timestamp", "city_name")
    }
    data = {
        name: value
        for name, value in nested_reading.items()
        if name not in poll_metadata
    }
    response = {"http_status": 200, "body": json.dumps({"status": "ok", "data": data})}
    return {
        "response_id": response_id,
        "station_uid": 1,
        **poll_metadata,
        **response,
        **fields,
    }


def make_message(offset: int, payload: dict | str | bytes | None, **fields) -> dict:
    """Build a message log record. By default, ``logged_at`` increases with the offset."""
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "topic": REALTIME_TOPIC,
        "log_partition": 0,
        "log_offset": offset,
        "logged_at": START + timedelta(seconds=offset),
        "payload": serialized.encode() if isinstance(serialized, str) else serialized,
        **fields,
    }


def make_dataset_df(
    spark: SparkSession, dataset_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the named dataset's schema; missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(dataset_name, rows), DATASETS[dataset_name]
    )


def make_messages_df(spark: SparkSession, *payloads) -> DataFrame:
    return make_dataset_df(
        spark, "message_log", [make_message(*entry) for entry in enumerate(payloads)]
    )


def make_serving_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a serving DataFrame, defaulting to city A, sequential row IDs and hourly timestamps."""
    defaults = [
        {"row_id": i, "city_name": "A", "timestamp": time_at(i)}
        for i in range(len(rows))
    ]
    return make_dataset_df(
        spark, "serving_readings", [base | row for base, row in zip(defaults, rows)]
    )


def write_rows(path: Path, dataset_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(dataset_name, rows), path)


def write_datasets(data_dir: Path, **datasets: list[dict]) -> str:
    for name, rows in datasets.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


class AppendableLog:
    """Parquet-backed message log for tests; each append is streamed as a separate micro-batch."""

    def __init__(self, spark: SparkSession, log_dir: Path):
        log_dir.mkdir()
        self.folder, self.offset = log_dir, 0
        self.stored = ParquetLog(spark, str(log_dir), files_per_batch=1)

    def add(self, *payloads, **fields) -> None:
        path = self.folder / f"{self.offset:05d}.parquet"
        rows = [
            make_message(*entry, **fields) for entry in enumerate(payloads, self.offset)
        ]
        write_rows(path, "message_log", rows)
        self.offset += len(payloads)
        os.utime(path, (self.offset, self.offset))

    def stream(self) -> DataFrame:
        return self.stored.stream(REALTIME_TOPIC)


def delete_last_commit(stream_checkpoint: StreamCheckpoint) -> None:
    """Simulate a crash between writing and committing the last batch, so it is replayed on restart."""
    commits_dir = Path(stream_checkpoint.checkpoint, "commits")
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails any task that evaluates the rows."""
    return df.where("assert_true(spark_partition_id() < 0, 'task failed') IS NULL")


def read_side_output(spark: SparkSession, path: Path) -> DataFrame:
    """Read the side output of a job's latest run."""
    return spark.read.parquet(str(max(path.glob("0*-*"))))


def list_data_files(data_dir: Path | str) -> set[str]:
    return set(map(str, Path(data_dir).rglob("*.parquet")))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-naive UTC timestamps."""
    arrow_schema = to_arrow_schema(df.schema.toNullable(), timestamp_utc=False)
    return df.toArrow().cast(arrow_schema).to_pylist(maps_as_pydicts="strict")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [tuple(row.values()) for row in collect_records(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in values(df, column)]


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage, in descending order."""
    partition_ids = (
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return sorted(Counter(partition_ids).values(), reverse=True)


def _to_arrow_table(dataset_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DATASETS[dataset_name], timestamp_utc=False)
    )
