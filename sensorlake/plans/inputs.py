"""Shared helpers for loading query inputs."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.messages import filter_by_topic
from sensorlake.schemas import REALTIME_TOPIC
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import (
    dataset_path,
    read_dataset,
    repartition_if_needed,
)
from sensorlake.sources.lake import append_to_lake
from sensorlake.sources.log import ParquetLog


def read_serving_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "serving_readings")


def read_lake_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "lake_readings")


def issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "issued_forecasts")


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_dataset(spark, data_dir, "feed_responses"), "response_id"
    )


def window_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_dataset(spark, data_dir, "window_files"), "file_id"
    )


def message_log(spark: SparkSession, data_dir: str) -> ParquetLog:
    return ParquetLog(spark, dataset_path(data_dir, "message_log"))


def read_realtime_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(message_log(spark, data_dir).read(), REALTIME_TOPIC)


def stream_realtime_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_log(spark, data_dir).stream(REALTIME_TOPIC)


def write_scratch_lake(spark: SparkSession, data_dir: str) -> str:
    """Write the nested readings to a scratch lake partitioned by city and return its path."""
    lake_path = new_scratch_path(spark, "lake")
    append_to_lake(read_lake_readings(spark, data_dir), lake_path)
    return lake_path
