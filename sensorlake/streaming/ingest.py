"""Ingestion streams: landed responses to the log, historical topic to the lake, lake to serving."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import poll_time
from sensorlake.jobs.quarantine import quarantine_rejected_rows
from sensorlake.jobs.serving import sync_serving_incremental
from sensorlake.operators.feed import responses_to_messages
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.operators.messages import parse_nested_readings, with_lake_reject_reason
from sensorlake.operators.ranking import get_earliest_per_key
from sensorlake.schemas import (
    ARRIVAL_ORDER,
    DATASETS,
    READING_KEY,
    REJECTED_TOPIC,
    TOPICS,
)
from sensorlake.session import cached
from sensorlake.sources.datasets import (
    read_parquet,
    repartition_if_needed,
    stream_parquet,
)
from sensorlake.sources.lake import create_lake
from sensorlake.sources.log import MessageLog
from sensorlake.sources.manifests import COMMITS_DIR
from sensorlake.sources.tables import PartitionedTable, KeyedStore, SourceOffset, Table
from sensorlake.streaming.runs import StreamCheckpoint, foreach_batch, start

LAKE_INTERVAL = "5 minutes"
SERVING_INTERVAL = "10 minutes"


def start_publishing(
    responses_path: str,
    log: MessageLog,
    checkpoint: StreamCheckpoint,
    topics: Sequence[str] = TOPICS,
    rejected_topic: str = REJECTED_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish valid responses to all ``topics`` and invalid ones to ``rejected_topic``.

    The landing directory is read as a stream, so later runs process only new files.
    """
    spark = checkpoint.spark
    schema = DATASETS["feed_responses"]
    responses = repartition_if_needed(
        stream_parquet(spark, responses_path, schema),
        "response_id",
        sized_like=read_parquet(spark, responses_path, schema),
    )
    messages = responses_to_messages(responses, topics, rejected_topic)
    return start(log.writer(messages), checkpoint, interval)


def start_history_ingest(
    messages: DataFrame,
    lake_path: str,
    checkpoint: StreamCheckpoint,
    interval: str | None = LAKE_INTERVAL,
) -> StreamingQuery:
    """Append each message to the lake exactly once as a nested row.

    Malformed messages become rows of nulls, and empty city names are stored as null. The batch ID
    is committed with the rows, so replaying a batch is a no-op.
    """
    lake = create_lake(checkpoint.spark, lake_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.append(batch_df, SourceOffset(checkpoint.stream_id(), batch_id))

    readings = nullify_empty_city(parse_nested_readings(messages))
    output_df = readings.select(*lake.schema.names, "logged_at")
    return start(output_df.writeStream.foreachBatch(write_batch), checkpoint, interval)


def nullify_empty_city(readings: DataFrame) -> DataFrame:
    return readings.withColumn("city_name", F.expr("nullif(city_name, '')"))


def start_serving_sync(
    lake_path: str,
    table: Table,
    checkpoint: StreamCheckpoint,
    interval: str | None = SERVING_INTERVAL,
) -> StreamingQuery:
    """Incrementally sync the serving table alongside ingestion, reading each lake file once."""
    lake = create_lake(checkpoint.spark, lake_path)
    return start_commit_listener(
        lake, lambda: sync_serving_incremental(lake, table), checkpoint, interval
    )


def start_commit_listener(
    table: Table,
    on_commit: Callable[[], None],
    checkpoint: StreamCheckpoint,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that calls ``on_commit`` when ``table`` changes, at most once per ``interval``."""
    commits = checkpoint.spark.readStream.text(
        f"{table.path.rstrip('/')}/{COMMITS_DIR}/[0-9]*"
    )
    return start(foreach_batch(commits, lambda _: on_commit()), checkpoint, interval)


def start_lake_replay(
    messages: DataFrame,
    lake_path: str,
    quarantine: KeyedStore,
    checkpoint: StreamCheckpoint,
    interval: str | None = None,
) -> StreamingQuery:
    """Backfill the earliest message for each (city, poll time, station ID) missing from the lake.

    Messages are deduplicated against the lake itself, so there is no streaming state to grow or
    expire. Replaying a batch or the entire topic is idempotent.
    """
    lake = create_lake(checkpoint.spark, lake_path)

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            quarantine_rejected_rows(batch_df, quarantine)
            _append_new_readings(batch_df.where("reason IS NULL"), lake)

    return start(
        foreach_batch(
            with_lake_reject_reason(parse_nested_readings(messages)), write_batch
        ),
        checkpoint,
        interval,
    )


def _append_new_readings(readings: DataFrame, lake: PartitionedTable) -> None:
    """Append readings missing from the lake, scanning only the day partitions in the batch."""
    days = {day for (day,) in readings.select(lake.day).distinct().collect()}
    if not days:
        return
    existing_keys = (
        lake.read_days(days).select("city_name", poll_time(), "idx").distinct()
    )
    deduped_df = get_earliest_per_key(readings, READING_KEY, ARRIVAL_ORDER)
    lake.append(
        deduped_df.join(
            hint_shuffle_join(existing_keys), list(READING_KEY), "left_anti"
        )
    )
