"""Speed layer: materializes the realtime topic into readings and hourly metrics tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import epoch_hour
from sensorlake.jobs.quarantine import quarantine_rejected_rows
from sensorlake.operators.hourly import hourly_metrics
from sensorlake.operators.messages import parse_flat_readings, with_reject_reason
from sensorlake.schemas import MESSAGE
from sensorlake.session import cached, default_parallelism, settings
from sensorlake.sources import stores
from sensorlake.sources.datasets import stream_parquet
from sensorlake.sources.folders import Location
from sensorlake.sources.tables import KeyedStore, Table
from sensorlake.streaming.runs import (
    ZERO_INTERVAL,
    StreamCheckpoint,
    StreamStarter,
    foreach_batch,
    start,
)

# The hourly state has only one row per city and open window, and every state partition is
# committed in each batch, so it uses fewer partitions than the messages do.
_CORES_PER_STATE_PARTITION = 4


@dataclass(frozen=True)
class SpeedTables:
    latest_readings: KeyedStore
    hourly_metrics: KeyedStore
    quarantine: KeyedStore


def speed_tables(spark: SparkSession, root: str) -> SpeedTables:
    """Return the speed layer's file-backed tables under ``root``."""
    return SpeedTables(
        stores.latest_readings_table(spark, f"{root}/latest_readings"),
        stores.hourly_metrics_table(spark, f"{root}/hourly_metrics"),
        stores.message_quarantine_table(spark, f"{root}/message_quarantine"),
    )


def build_speed_layer_streams(
    messages: DataFrame,
    tables: SpeedTables,
    checkpoint_root: str,
    interval: str | None = None,
) -> list[StreamStarter]:
    """Build both speed layer streams for ``run_streams``, each with its own checkpoint."""
    readings_checkpoint = StreamCheckpoint(
        messages.sparkSession, f"{checkpoint_root}/latest_readings"
    )
    metrics_checkpoint = StreamCheckpoint(
        messages.sparkSession, f"{checkpoint_root}/hourly_metrics"
    )
    return [
        lambda: start_latest_readings(
            messages,
            tables.latest_readings,
            tables.quarantine,
            readings_checkpoint,
            interval,
        ),
        lambda: start_hourly_metrics(
            messages, tables.hourly_metrics, metrics_checkpoint, interval
        ),
    ]


def start_latest_readings(
    messages: DataFrame,
    table: KeyedStore,
    quarantine: KeyedStore,
    checkpoint: StreamCheckpoint,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert readings by city, poll time and station, however late. Quarantine rows missing a key."""

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            table.upsert(batch_df.where("reason IS NULL"))
            quarantine_rejected_rows(batch_df, quarantine)

    table.create()
    return start(
        foreach_batch(with_reject_reason(parse_flat_readings(messages)), write_batch),
        checkpoint,
        interval,
    )


def start_hourly_metrics(
    messages: DataFrame,
    table: KeyedStore,
    checkpoint: StreamCheckpoint,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert every hourly window updated by a batch, including windows that are still open.

    Once the watermark from earlier batches closes a window, its state is evicted and late messages
    for it are dropped. A backlog processed as one batch has no prior watermark, so nothing is late.
    """
    metrics = hourly_metrics(
        parse_flat_readings(messages), logged_at=F.max("logged_at")
    )
    metrics = metrics.withColumn("run_no", F.lit(checkpoint.run_no))
    table.create()
    with settings(checkpoint.spark, _hourly_state_settings(checkpoint.spark)):
        return start(
            foreach_batch(metrics, table.upsert).outputMode("update"),
            checkpoint,
            interval,
        )


def replay_by_arrival_hour(
    messages: DataFrame, table: KeyedStore, work_path: str
) -> None:
    """Replay logged messages through the hourly stream, one micro-batch per arrival hour.

    This reproduces a live run, including dropped late data. Messages are staged in one partition
    per hour, and the partitions are moved into the stream's input directory in order, so
    ``work_path`` must support atomic directory renames, as HDFS does. An interrupted replay resumes
    where it stopped.
    """
    spark = messages.sparkSession
    messages_with_hour = messages.withColumn("hour", epoch_hour("logged_at"))
    staging_table = Table(
        spark, f"{work_path}/waiting", messages_with_hour.schema, partition_by=["hour"]
    )
    if not staging_table.exists():
        # Parsing runs one task per file, so salt each hour into up to one file per core.
        salted_df = messages_with_hour.withColumn(
            "file_no", F.pmod(F.xxhash64("log_offset"), default_parallelism(spark))
        )
        staging_table.replace(salted_df.hint("rebalance", "hour", "file_no"))
    staging_dir = Location(spark, staging_table.live_folders()[0])
    hours = [
        name.removeprefix("hour=")
        for name in staging_dir.names()
        if name.startswith("hour=")
    ]

    input_dir = Location(spark, f"{work_path}/inbox")
    input_dir.make_folder()
    input_stream = stream_parquet(spark, f"{input_dir.path}/*", MESSAGE)
    checkpoint = StreamCheckpoint(spark, f"{work_path}/progress")
    query = start_hourly_metrics(input_stream, table, checkpoint, ZERO_INTERVAL)
    try:
        query.processAllAvailable()
        for hour in sorted(hours, key=int):
            (staging_dir / f"hour={hour}").move_to(input_dir / hour)
            query.processAllAvailable()
    finally:
        query.stop()


def _hourly_state_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # Filter late rows using the watermark from all prior batches; the default lags one batch.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        # The next batch evicts closed windows from state; a no-data batch would only add a write.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            max(default_parallelism(spark) // _CORES_PER_STATE_PARTITION, 2)
        ),
    }
