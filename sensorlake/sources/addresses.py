"""Resolve command-line addresses to message logs and tables."""

from collections.abc import Callable
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import NUMBERED_SERVING, struct_of
from sensorlake.sources.connectors import (
    CASSANDRA_FORMAT,
    MONGODB_FORMAT,
    ConnectorTable,
    JdbcTable,
    KeyedConnectorTable,
)
from sensorlake.sources.datasets import read_parquet
from sensorlake.sources.definitions import GENERATED_ID
from sensorlake.sources.folders import Location
from sensorlake.sources.log import KafkaLog, MessageLog, ParquetLog
from sensorlake.sources.stores import serving_table, stored_serving_table
from sensorlake.sources.tables import KeyedStore, KeyedTable, Store, Table

ADDRESS_HELP = """An address is a folder on any file system that Spark reads, or one of:
  kafka://host:9092?option=value          the message log
  folder?files_per_batch=100              a log of files, whose backlog is taken in steps
  jdbc:postgresql://host/database#table   the serving table, the forecast table
  mongodb://host/database#collection      the measurement documents
  cassandra://host/keyspace#table         the realtime tables"""

_CASSANDRA_PORT = 9042


def open_log(spark: SparkSession, address: str, from_start: bool = False) -> MessageLog:
    """Open a message log. New Kafka streams start at the latest offsets unless ``from_start``."""
    if address.startswith("kafka://"):
        offsets = "earliest" if from_start else "latest"
        servers, _, query = address.removeprefix("kafka://").partition("?")
        return KafkaLog(
            spark, servers, starting_offsets=offsets, options=dict(parse_qsl(query))
        )
    path, _, files_per_batch = address.partition("?files_per_batch=")
    return ParquetLog(spark, path, int(files_per_batch) if files_per_batch else None)


def open_table(
    spark: SparkSession,
    address: str,
    table_factory: Callable[[SparkSession, str], Table],
) -> Store:
    """Open the table defined by ``table_factory``, backed by files, JDBC or MongoDB."""
    file_table = table_factory(spark, address)
    if address.startswith("jdbc:"):
        url, table_name = _parse_server_and_table(address)
        return JdbcTable(
            spark, url, table_name, file_table.schema, generated=[GENERATED_ID]
        )
    if address.startswith(("mongodb://", "mongodb+srv://")):
        uri, collection = _parse_server_and_table(address)
        database = urlsplit(uri).path.strip("/")
        options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        return ConnectorTable(spark, MONGODB_FORMAT, file_table.schema, options)
    return file_table


def open_keyed_table(
    spark: SparkSession,
    address: str,
    table_factory: Callable[[SparkSession, str], KeyedTable],
) -> KeyedStore:
    """Open the keyed table defined by ``table_factory``, backed by files or Cassandra."""
    table = table_factory(spark, address)
    if not address.startswith("cassandra://"):
        return table
    uri, table_name = _parse_server_and_table(address)
    parsed_uri = urlsplit(uri)
    options = {
        "spark.cassandra.connection.host": parsed_uri.hostname,
        "spark.cassandra.connection.port": str(parsed_uri.port or _CASSANDRA_PORT),
        "keyspace": parsed_uri.path.strip("/"),
        "table": table_name,
    }
    return KeyedConnectorTable(
        spark,
        CASSANDRA_FORMAT,
        table.schema,
        options,
        key=table.key,
        version=table.version,
    )


def read_serving(spark: SparkSession, address: str) -> DataFrame:
    """Read a serving table, whether it is synced, upserted or stored as plain Parquet.

    Columns missing from plain Parquet files are left out, so that a job requiring them can report
    which ones are missing.
    """
    table = open_table(spark, address, serving_table)
    if not isinstance(table, Table):
        return table.read()
    if table.exists():
        return stored_serving_table(spark, address).read()
    if not Location(spark, address).exists():
        raise FileNotFoundError(f"there is no serving table at {address}")
    columns = spark.read.parquet(address).columns
    dtypes = {
        field.name: field.dataType
        for field in NUMBERED_SERVING
        if field.name in columns
    }
    return read_parquet(spark, address, struct_of(**dtypes))


def _parse_server_and_table(address: str) -> tuple[str, str]:
    server, _, table_name = address.rpartition("#")
    if not (server and table_name):
        raise ValueError("a database address must end in #table")
    return server, table_name
