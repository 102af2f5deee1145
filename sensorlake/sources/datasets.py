"""Batch and streaming readers for Parquet datasets with explicit schemas."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.schemas import DATASETS
from sensorlake.session import default_parallelism, use_utc
from sensorlake.sources.folders import Location


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, dataset_path(data_dir, name), DATASETS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory.

    The explicit schema prevents a city partition value such as ``0417`` being inferred as numeric.
    """
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_parquet``, but return an empty DataFrame if the path does not exist."""
    if Location(spark, path).exists():
        return read_parquet(spark, path, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_small_df(spark, [], schema)


def create_small_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame via Arrow from driver-side rows, e.g. model weights."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or a directory as new files arrive."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so express the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def repartition_if_needed(
    df: DataFrame, *key_cols: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by a unique key if the scan has too few partitions to keep the cores busy.

    This is worthwhile before parsing text, and leaves large inputs unchanged. A stream has no
    partition count, so pass a batch scan of the same files as ``sized_like``.
    """
    parallelism = default_parallelism(df.sparkSession)
    num_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, *key_cols)
        if 0 < num_partitions <= parallelism // 2
        else df
    )
