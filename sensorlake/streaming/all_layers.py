"""End-to-end pipeline in one application: responses, log, lake, realtime tables and serving table.

Every stage is checkpointed, so a run can be stopped at any point and restarted.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.jobs.retention import remove_expired, open_retained_stores
from sensorlake.operators.status import with_speed_layer_counts
from sensorlake.schemas import HISTORICAL_TOPIC, REALTIME_TOPIC
from sensorlake.sources.log import ParquetLog
from sensorlake.sources.stores import serving_table
from sensorlake.streaming.ingest import (
    LAKE_INTERVAL,
    SERVING_INTERVAL,
    start_commit_listener,
    start_history_ingest,
    start_publishing,
    start_serving_sync,
)
from sensorlake.streaming.runs import (
    REALTIME_INTERVAL,
    StreamCheckpoint,
    StreamStarter,
    run_streams,
)
from sensorlake.streaming.speed import (
    SpeedTables,
    build_speed_layer_streams,
    speed_tables,
)

RETENTION_INTERVAL = "1 hour"


def run_all_layers(spark: SparkSession, responses_path: str, root: str) -> DataFrame:
    """Update all stores under ``root`` from the landed responses and return a per-city report."""
    run_streams(_build_publisher_stream(spark, responses_path, root, interval=None))
    run_streams(
        *_build_subscriber_streams(spark, root, interval=None, lake_interval=None)
    )
    run_streams(_build_serving_sync_stream(spark, root, interval=None))
    return _build_city_report(
        serving_table(spark, f"{root}/serving").read(), speed_tables(spark, root)
    )


def build_live_streams(
    spark: SparkSession,
    responses_path: str,
    root: str,
    interval: str = REALTIME_INTERVAL,
    lake_interval: str = LAKE_INTERVAL,
    serving_interval: str = SERVING_INTERVAL,
) -> list[StreamStarter]:
    """Build streams for ``run_streams`` that resume from the ``run_all_layers`` checkpoints."""
    return [
        _build_publisher_stream(spark, responses_path, root, interval),
        *_build_subscriber_streams(spark, root, interval, lake_interval),
        _build_serving_sync_stream(spark, root, serving_interval),
    ]


def build_retention_stream(
    spark: SparkSession,
    root: str,
    retention_periods: Mapping[str, timedelta],
    interval: str | None = RETENTION_INTERVAL,
) -> StreamStarter:
    """Build a stream that enforces each store's retention period using wall-clock time.

    It triggers only while the lake receives writes. Run it alongside the streams that write the
    stores, since only the writing process may delete their files.
    """
    tables = open_retained_stores(spark, root)

    def apply_retention() -> None:
        for store_name, period in retention_periods.items():
            remove_expired(store_name, tables[store_name], datetime.now(UTC), period)

    checkpoint = StreamCheckpoint(spark, f"{root}/progress/retention")
    return lambda: start_commit_listener(
        tables["lake"], apply_retention, checkpoint, interval
    )


def _build_serving_sync_stream(
    spark: SparkSession, root: str, interval: str | None
) -> StreamStarter:
    table = serving_table(spark, f"{root}/serving")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress/serving")
    return lambda: start_serving_sync(f"{root}/lake", table, checkpoint, interval)


def _build_publisher_stream(
    spark: SparkSession, responses_path: str, root: str, interval: str | None
) -> StreamStarter:
    log = ParquetLog(spark, f"{root}/log")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress/publish")
    return lambda: start_publishing(responses_path, log, checkpoint, interval=interval)


def _build_subscriber_streams(
    spark: SparkSession, root: str, interval: str | None, lake_interval: str | None
) -> list[StreamStarter]:
    log = ParquetLog(spark, f"{root}/log")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress/lake")
    history = log.stream(HISTORICAL_TOPIC)
    realtime = log.stream(REALTIME_TOPIC)
    return [
        lambda: start_history_ingest(
            history, f"{root}/lake", checkpoint, lake_interval
        ),
        *build_speed_layer_streams(
            realtime, speed_tables(spark, root), f"{root}/progress", interval
        ),
    ]


def _build_city_report(serving_df: DataFrame, speed_layer: SpeedTables) -> DataFrame:
    # Every response has a city name, so a null here is an empty name that the lake stored as null.
    city_stats = serving_df.groupBy(F.expr("coalesce(city_name, '') AS city_name")).agg(
        F.count("*").alias("records"),
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
    )
    report = with_speed_layer_counts(
        city_stats,
        speed_layer.latest_readings.read(),
        speed_layer.hourly_metrics.read(),
    )
    return report.drop("message_count", "newest_reading")
