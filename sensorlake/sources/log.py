"""The message log, backed by Kafka topics or a directory of Parquet files.

Both backends return the ``schemas.MESSAGE`` schema, so jobs can use them interchangeably.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.schemas import MESSAGE, TEXT, TOPICS, struct_of
from sensorlake.session import default_parallelism, use_utc
from sensorlake.sources.datasets import (
    read_parquet,
    repartition_if_needed,
    stream_parquet,
)
from sensorlake.sources.folders import Location

_OFFSET_COLUMNS = ("log_partition", "log_offset")
_LABEL_SCHEMA = struct_of(city_name=TEXT, station_name=TEXT)


class MessageLog(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self, topic: str) -> DataFrame:
        """Stream messages from one topic."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the output of ``feed.responses_to_messages``."""


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet-backed log. Without ``files_per_batch``, all pending files form one micro-batch."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return repartition_if_needed(self._scan(), *_OFFSET_COLUMNS)

    def read_labelled(self) -> DataFrame:
        """Read messages, including the city_name and station_name columns stored by ``writer``."""
        return read_parquet(self.spark, self.path, struct_of(MESSAGE, _LABEL_SCHEMA))

    def stream(self, topic: str) -> DataFrame:
        batch_df = self._scan()
        messages_df = stream_parquet(
            self.spark, self.path, MESSAGE, self.files_per_batch
        )
        topic_df = messages_df.where(F.col("topic") == topic)
        return repartition_if_needed(topic_df, *_OFFSET_COLUMNS, sized_like=batch_df)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a Parquet stream writer, partitioned by topic.

        Response IDs serve as offsets because they are unique and stable across batch replays.
        """
        log_df = messages_df.selectExpr(
            "topic",
            "0 AS log_partition",
            "response_id AS log_offset",
            "current_timestamp() AS logged_at",
            "CAST(payload AS binary) AS payload",
            *_LABEL_SCHEMA.names,
        )
        return (
            log_df.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def _scan(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is no message log at {self.path}")
        return read_parquet(self.spark, self.path, MESSAGE)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires Spark's Kafka connector, to which ``options`` are passed."""

    spark: SparkSession
    servers: str
    topics: Sequence[str] = TOPICS
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        use_utc(self.spark)
        options = self._options(subscribe=",".join(self.topics))
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self, topic: str) -> DataFrame:
        """Stream one topic, skipping expired offsets instead of failing."""
        use_utc(self.spark)
        options = self._options(
            subscribe=topic,
            startingOffsets=self.starting_offsets,
            failOnDataLoss="false",
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an at-least-once Kafka stream writer; task retries may send duplicates."""
        options = self._options(**{"kafka.acks": "all", "kafka.retries": "3"})
        return (
            to_kafka_records(messages_df).writeStream.format("kafka").options(**options)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        """Build the connector options.

        ``minPartitions`` spreads reads across all cores, even for a single-partition topic.
        """
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "minPartitions": str(default_parallelism(self.spark)),
        }
        return {**base_options, **defaults, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "topic",
        "partition AS log_partition",
        "offset AS log_offset",
        "timestamp AS logged_at",
        "value AS payload",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert to Kafka records keyed by station, so each station's readings share a partition."""
    return messages_df.selectExpr(
        "topic", "CAST(station_uid AS string) AS key", "payload AS value"
    )
