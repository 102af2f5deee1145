"""Data lake maintenance jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import poll_time
from sensorlake.operators.flatten import flatten_to_serving_rows
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.reporting import LOG
from sensorlake.session import materialize, shuffle_partitions
from sensorlake.sources.lake import create_lake, read_city, read_lake
from sensorlake.sources.tables import make_row_count_validator

_MIN_ROWS_PER_FILE_LIMIT = 100_000
_MAX_ROWS_PER_FILE_LIMIT = 2_000_000


def read_city_history(spark: SparkSession, lake_path: str, city: str) -> DataFrame:
    """Return a city's readings, scanning only that city's partition."""
    readings = flatten_to_serving_rows(
        read_city(spark, lake_path, city), measures=["pm25"]
    )
    return readings.select("timestamp", "idx", "station_name", "aqi", "pm25")


def storage_report(spark: SparkSession, lake_path: str) -> DataFrame:
    """Report rows, files and bytes per city partition, reading only city names and file metadata."""
    file_stats_df = (
        _read_with_file_metadata(spark, lake_path)
        .groupBy("city_name", "file_path", "file_size")
        .count()
    )
    city_stats_df = materialize(
        file_stats_df.groupBy("city_name").agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
    )
    return city_stats_df.withColumn(
        "lake_bytes", city_stats_df.agg(F.sum("total_bytes")).scalar()
    )


def rewrite_lake(
    spark: SparkSession,
    source_path: str,
    lake_path: str,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite a lake with rows from another lake or plain files, compacted by city and day.

    A partition with up to ``rows_per_file`` rows is written as one file. The limit defaults to the
    mean rows per task, clamped between 100,000 and 2,000,000. Larger partitions are salted across
    one task per output file. The salt comes from each row's position in its source file, which is
    stable across task retries and differs even between duplicate rows. The result is committed
    only if its row count matches the source.
    """
    lake = create_lake(spark, lake_path)
    source_df = read_lake(spark, source_path, with_files=True)
    source_df = source_df.withColumn(
        "folder", F.xxhash64(F.expr(lake.city_folder), lake.day)
    )
    partition_counts_df = materialize(source_df.groupBy("folder").count())
    total_rows = partition_counts_df.agg(F.sum("count")).first()[0] or 0
    num_tasks = shuffle_partitions(spark)
    if rows_per_file is None:
        rows_per_file = min(
            max(total_rows // num_tasks, _MIN_ROWS_PER_FILE_LIMIT),
            _MAX_ROWS_PER_FILE_LIMIT,
        )
    file_counts_df = partition_counts_df.select(
        "folder", F.ceil(F.col("count") / rows_per_file).alias("files")
    )
    repartitioned_df = source_df.join(
        broadcast_if_small(file_counts_df.where("files > 1")), "folder", "left"
    ).repartition(
        max(num_tasks, total_rows // rows_per_file),
        "folder",
        F.expr("pmod(xxhash64(file_path, row_index), coalesce(files, 1))"),
    )
    replace(lake, rebalances=False).replace(
        repartitioned_df, make_row_count_validator(source_df)
    )
    LOG.info("lake compacted with all of its %d rows", total_rows)


def build_partition_report(spark: SparkSession, lake_path: str) -> DataFrame:
    """Report the row count, checksums and file count of each city and day partition."""
    lake_df = _read_with_file_metadata(spark, lake_path).withColumn(
        "poll_date", F.to_date(poll_time())
    )
    file_stats_df = lake_df.groupBy("city_name", "poll_date", "file_path").agg(
        F.count("*").alias("row_count"),
        F.expr("coalesce(sum(aqi), 0) AS aqi_sum"),
        F.expr("sum(greatest(size(iaqi), 0)) AS sensor_entries"),
    )
    return file_stats_df.groupBy("city_name", "poll_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("aqi_sum").alias("aqi_sum"),
        F.sum("sensor_entries").alias("sensor_entries"),
        F.count("*").alias("file_count"),
    )


def _read_with_file_metadata(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read rows with file metadata. Empty city names become null, as the two share a partition."""
    lake_df = read_lake(spark, lake_path, with_files=True)
    return lake_df.withColumn("city_name", F.expr("nullif(city_name, '')"))
