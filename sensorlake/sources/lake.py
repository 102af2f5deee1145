"""The data lake: nested readings stored as Parquet, partitioned by city and then by poll date.

City partitions use a short, sanitized form of the city name; the original is stored in the rows.
Plain Parquet files of nested readings can also be read as a lake, or imported into one.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import parse_time_sql
from sensorlake.schemas import NESTED_READING, TIMESTAMP, struct_of
from sensorlake.sources.datasets import read_parquet
from sensorlake.sources.folders import Location
from sensorlake.sources.manifests import COMMITS_DIR
from sensorlake.sources.tables import FILE_COLUMNS, PartitionedTable

_CITY_PARTITION_EXPR = """if(city_name != '',
    concat(regexp_replace(left(city_name, 32), '[^A-Za-z0-9]', '_'), '-', hex(xxhash64(city_name))),
    'unnamed')"""

_PLAIN_PARQUET_PATTERN = re.compile(r"city_name=.*|.*\.parquet", re.DOTALL)


def lake_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the lake table at ``path``. Rows from the log also store their arrival time."""
    return PartitionedTable(
        spark,
        path,
        NESTED_READING,
        time=parse_time_sql("fetch_timestamp"),
        city_folder=_CITY_PARTITION_EXPR,
        bookkeeping=struct_of(logged_at=TIMESTAMP),
    )


def create_lake(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the lake at ``path`` for writing, creating it if needed."""
    if _is_plain_parquet(spark, path):
        raise ValueError(
            f"{path} holds plain files, which writing would hide; import them first"
        )
    Location(spark, f"{path}/{COMMITS_DIR}").make_folder()
    return lake_table(spark, path)


def append_to_lake(readings_df: DataFrame, path: str) -> None:
    create_lake(readings_df.sparkSession, path).append(readings_df)


def read_lake(spark: SparkSession, path: str, with_files: bool = False) -> DataFrame:
    """Read the lake. ``with_files`` adds the file_path, file_size and row_index columns."""
    _require_lake_exists(spark, path)
    file_cols = FILE_COLUMNS.names if with_files else []
    if _is_plain_parquet(spark, path):
        df = read_parquet(spark, path, NESTED_READING)
        return df.select(
            *NESTED_READING.names, *[f"_metadata.{name}" for name in file_cols]
        )
    lake = lake_table(spark, path)
    return (
        lake.versions().select(*NESTED_READING.names, *file_cols)
        if file_cols
        else lake.read()
    )


def read_city(spark: SparkSession, path: str, city: str) -> DataFrame:
    """Read one city's rows, pruning the other cities' partitions."""
    _require_lake_exists(spark, path)
    if _is_plain_parquet(spark, path):
        return read_lake(spark, path).where(F.col("city_name") == city)
    return lake_table(spark, path).read_city(city)


def _require_lake_exists(spark: SparkSession, path: str) -> None:
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no lake at {path}")


def _is_plain_parquet(spark: SparkSession, path: str) -> bool:
    root = Location(spark, path)
    if root.is_file():
        return True
    entries = () if (root / COMMITS_DIR).exists() else root.names_backwards()
    return any(map(_PLAIN_PARQUET_PATTERN.fullmatch, entries))
