"""Stored table definitions: schemas, keys and file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    BAND_CHANGE,
    CITY_GAUGE,
    DATASETS,
    DOCUMENT,
    FORECAST,
    HOUR_KEY,
    HOURLY_METRICS,
    INT,
    LATEST_READING,
    LIVE_FORECAST,
    LONG,
    MESSAGE,
    MESSAGE_KEY,
    READING_KEY,
    REALTIME_KEY,
    SERVING,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from sensorlake.sources.tables import PartitionedTable, KeyedTable, Table

# The realtime tables are written every few seconds, so hash cities into a few buckets.
_CITY_BUCKET_EXPR = "pmod(xxhash64(city_name), 8)"


def serving_table(
    spark: SparkSession, path: str, schema: StructType = SERVING
) -> PartitionedTable:
    return PartitionedTable(spark, path, schema, time="timestamp")


def keyed_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a serving table that is upserted by key instead of overwritten."""
    return KeyedTable(spark, path, SERVING, key=READING_KEY, time="timestamp")


def stored_serving_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the serving table at ``path``, detecting whether it is keyed."""
    return KeyedTable.stored_at(spark, path) or serving_table(spark, path)


def document_collection(spark: SparkSession, path: str) -> Table:
    """Return the document table, stored as JSON Lines with null fields included."""
    return Table(
        spark, path, DOCUMENT, "json", write_options={"ignoreNullFields": "false"}
    )


def forecast_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, FORECAST)


def latest_readings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the realtime readings table, which keeps the last message to arrive for each key."""
    return KeyedTable(
        spark,
        path,
        LATEST_READING,
        key=REALTIME_KEY,
        version=ARRIVAL_ORDER,
        bookkeeping=ARRIVAL,
        time="timestamp",
        city_folder=_CITY_BUCKET_EXPR,
    )


def hourly_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly metrics table, which keeps the latest write for each city and hour.

    ``aqi_count`` supports rollups across hours, ``run_no`` identifies the streaming run that wrote
    the row, and ``logged_at`` is the arrival time of the hour's last message.
    """
    return KeyedTable(
        spark,
        path,
        HOURLY_METRICS,
        key=HOUR_KEY,
        bookkeeping=struct_of(aqi_count=LONG, run_no=INT, logged_at=TIMESTAMP),
        time="window_start",
        city_folder=_CITY_BUCKET_EXPR,
    )


def gauge_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CITY_GAUGE, key=["city_name"])


def band_change_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, BAND_CHANGE, key=["idx", "changed_at"], time="changed_at"
    )


def live_forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, LIVE_FORECAST, key=["city_name", "step"])


def message_quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, struct_of(MESSAGE, reason=TEXT), key=MESSAGE_KEY)


def response_quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = struct_of(DATASETS["feed_responses"], reason=TEXT, missing_key=TEXT)
    return KeyedTable(spark, path, schema, key=["response_id"])


def serving_quarantine_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, struct_of(SERVING, reason=TEXT))


def save_side_output(df: DataFrame, path: str) -> DataFrame:
    """Write a job's side output, such as skipped rows, to the table at ``path`` and read it back.

    Each run replaces the previous run's output.
    """
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
