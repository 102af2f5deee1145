"""Streaming commands. Each runs until it is stopped, unless ``--once`` is passed."""

from typing import Annotated

from pyspark.sql import SparkSession

from sensorlake.cli import options
from sensorlake.reporting import LOG, write_report
from sensorlake.schemas import HISTORICAL_TOPIC, REALTIME_TOPIC, REJECTED_TOPIC
from sensorlake.sources import stores
from sensorlake.sources.addresses import open_keyed_table, open_log
from sensorlake.streaming import ingest, monitors, speed
from sensorlake.streaming.all_layers import (
    RETENTION_INTERVAL,
    build_live_streams,
    build_retention_stream,
    run_all_layers,
)
from sensorlake.streaming.runs import (
    REALTIME_INTERVAL,
    StreamCheckpoint,
    await_stream,
    run_streams,
)

ResponsesDir = Annotated[
    str, "folder in which the provider's responses land as Parquet"
]


def run_all(
    spark: SparkSession,
    responses: ResponsesDir,
    root: options.RootDir,
    interval: options.TriggerInterval = REALTIME_INTERVAL,
    lake_interval: options.TriggerInterval = ingest.LAKE_INTERVAL,
    serving_interval: options.TriggerInterval = ingest.SERVING_INTERVAL,
    keep: options.RetentionSpecs = None,
    once: options.RunOnce = False,
) -> None:
    """Process the backlog for all stores, then stream updates and enforce retention periods."""
    retention_periods = options.parse_retention_periods(keep)
    write_report("cities", run_all_layers(spark, responses, root).orderBy("city_name"))
    intervals = (interval, lake_interval, serving_interval)
    streams = [] if once else build_live_streams(spark, responses, root, *intervals)
    if retention_periods:
        streams.append(
            build_retention_stream(
                spark, root, retention_periods, None if once else RETENTION_INTERVAL
            )
        )
    run_streams(*streams)


def publish(
    spark: SparkSession,
    responses: ResponsesDir,
    log: options.LogUri,
    progress: options.CheckpointDir,
    realtime_topic: options.Topic = REALTIME_TOPIC,
    historical_topic: options.Topic = HISTORICAL_TOPIC,
    rejected_topic: options.Topic = REJECTED_TOPIC,
    interval: options.TriggerInterval = REALTIME_INTERVAL,
    once: options.RunOnce = False,
) -> None:
    """Publish valid responses to the realtime and historical topics, others to the rejected topic."""
    query = ingest.start_publishing(
        responses,
        open_log(spark, log),
        StreamCheckpoint(spark, progress),
        [realtime_topic, historical_topic],
        rejected_topic,
        None if once else interval,
    )
    await_stream(query)


def ingest_history(
    spark: SparkSession,
    log: options.LogUri,
    lake: options.LakePath,
    progress: options.CheckpointDir,
    topic: options.Topic = HISTORICAL_TOPIC,
    from_start: options.FromEarliest = False,
    interval: options.TriggerInterval = ingest.LAKE_INTERVAL,
    once: options.RunOnce = False,
) -> None:
    """Ingest every message from the historical topic into the lake exactly once."""
    messages_df = open_log(spark, log, from_start).stream(topic)
    trigger_interval = None if once else interval
    await_stream(
        ingest.start_history_ingest(
            messages_df, lake, StreamCheckpoint(spark, progress), trigger_interval
        )
    )


def follow_lake(
    spark: SparkSession,
    lake: options.LakePath,
    table: options.TablePath,
    progress: options.CheckpointDir,
    interval: options.TriggerInterval = ingest.SERVING_INTERVAL,
    once: options.RunOnce = False,
) -> None:
    """Incrementally sync new lake files to the serving table, concurrently with ingestion."""
    target = stores.serving_table(spark, table)
    trigger_interval = None if once else interval
    await_stream(
        ingest.start_serving_sync(
            lake, target, StreamCheckpoint(spark, progress), trigger_interval
        )
    )


def replay_history(
    spark: SparkSession,
    log: options.LogUri,
    lake: options.LakePath,
    quarantine: options.QuarantinePath,
    progress: options.CheckpointDir,
    topic: options.Topic = HISTORICAL_TOPIC,
) -> None:
    """Replay the historical topic from the start, append readings missing from the lake, and stop."""
    messages_df = open_log(spark, log, from_start=True).stream(topic)
    quarantine_table = stores.message_quarantine_table(spark, quarantine)
    await_stream(
        ingest.start_lake_replay(
            messages_df, lake, quarantine_table, StreamCheckpoint(spark, progress)
        )
    )


def speed_layer(
    spark: SparkSession,
    log: options.LogUri,
    latest: options.LatestReadingsUri,
    hourly: options.HourlyMetricsUri,
    quarantine: options.QuarantinePath,
    progress: options.CheckpointDir,
    topic: options.Topic = REALTIME_TOPIC,
    from_start: options.FromEarliest = False,
    interval: options.TriggerInterval = REALTIME_INTERVAL,
    once: options.RunOnce = False,
) -> None:
    """Run the realtime readings and hourly metrics streams; if either fails, both stop."""
    tables = speed.SpeedTables(
        open_keyed_table(spark, latest, stores.latest_readings_table),
        open_keyed_table(spark, hourly, stores.hourly_metrics_table),
        stores.message_quarantine_table(spark, quarantine),
    )
    messages_df = open_log(spark, log, from_start).stream(topic)
    run_streams(
        *speed.build_speed_layer_streams(
            messages_df, tables, progress, None if once else interval
        )
    )


def watch_cities(
    spark: SparkSession,
    log: options.LogUri,
    gauges: Annotated[str, "address of the table of each city's current aqi"],
    band_changes: Annotated[
        str, "address of the table of stations' moves between colour bands"
    ],
    progress: options.CheckpointDir,
    topic: options.Topic = REALTIME_TOPIC,
    from_start: options.FromEarliest = False,
    interval: options.TriggerInterval = REALTIME_INTERVAL,
    once: options.RunOnce = False,
) -> None:
    """Stream updates to the dashboard's city gauge and band change event tables."""
    messages_df = open_log(spark, log, from_start).stream(topic)
    gauge_table = open_keyed_table(spark, gauges, stores.gauge_table)
    event_table = open_keyed_table(spark, band_changes, stores.band_change_table)
    gauge_checkpoint = StreamCheckpoint(spark, f"{progress}/gauges")
    event_checkpoint = StreamCheckpoint(spark, f"{progress}/band_changes")
    trigger_interval = None if once else interval
    run_streams(
        lambda: monitors.start_city_gauge(
            messages_df, gauge_table, gauge_checkpoint, trigger_interval
        ),
        lambda: monitors.start_band_changes(
            messages_df, event_table, event_checkpoint, trigger_interval
        ),
    )


def reset_progress(spark: SparkSession, progress: options.CheckpointDir) -> None:
    """Reset the checkpoints of stopped streams. Tables are kept, and new writes replace old rows."""
    checkpoints = StreamCheckpoint.recorded_under(spark, progress)
    if not checkpoints:
        raise FileNotFoundError(f"no stream has recorded its progress in {progress}")
    for checkpoint in checkpoints:
        LOG.info("%s will start afresh as run %d", checkpoint.path, checkpoint.reset())


COMMANDS = (
    run_all,
    publish,
    ingest_history,
    follow_lake,
    replay_history,
    speed_layer,
    watch_cities,
    reset_progress,
)
