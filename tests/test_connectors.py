"""Tests for external database connectors. JDBC tests use Derby embedded in the Spark process.

The host names are placeholders and are never contacted.
"""

import pytest
from sensorlake.jobs.serving import sync_serving_table
from sensorlake.operators.flatten import flatten_to_serving_rows
from sensorlake.operators.messages import parse_keyed_readings
from sensorlake.sources import stores
from sensorlake.sources.addresses import (
    open_keyed_table,
    open_log,
    open_table,
    read_serving,
)
from sensorlake.sources.connectors import KeyedConnectorTable
from sensorlake.sources.definitions import build_cassandra_ddl
from tests.building import time_at, make_dataset_df, make_messages_df, reading, values


@pytest.fixture
def database(tmp_path) -> str:
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_jdbc_sync_overwrites_table_and_preserves_values(spark, database):
    table_uri = f"{database}#air_quality_data"
    table = open_table(spark, table_uri, stores.serving_table)
    sync_serving_table(make_dataset_df(spark, "lake_readings", [reading("Old")]), table)
    lake_df = make_dataset_df(
        spark,
        "lake_readings",
        [reading(" Ü "), reading("", time=time_at(50, 0.0001)), {}],
    )
    assert sync_serving_table(lake_df, table) == 3
    assert values(read_serving(spark, table_uri)) == values(
        flatten_to_serving_rows(lake_df)
    )


def test_connector_deduplicates_by_key_and_drops_metadata_columns(spark, database):
    file_table = stores.latest_readings_table(spark, "unused")
    options = {"url": database, "dbtable": "latest"}
    table = KeyedConnectorTable(
        spark,
        "jdbc",
        file_table.schema,
        options,
        key=file_table.key,
        version=file_table.version,
    )
    table.replace(parse_keyed_readings(make_messages_df(spark, reading("Old"))))
    table.replace(parse_keyed_readings(make_messages_df(spark, reading("B"))))
    table.upsert(
        parse_keyed_readings(make_messages_df(spark, reading(aqi=1), reading(aqi=2)))
    )
    assert values(table.read(), "city_name", "aqi") == [("A", 2), ("B", 10)]
    assert spark.read.jdbc(database, "latest").columns == file_table.schema.names


def test_uris_resolve_to_connector_and_table(spark):
    log = open_log(spark, "kafka://one.example:9092,two.example:9092", from_start=True)
    assert (log.servers, log.starting_offsets) == (
        "one.example:9092,two.example:9092",
        "earliest",
    )
    rate_limited_log = open_log(
        spark, "kafka://one.example:9092?maxOffsetsPerTrigger=500"
    )
    assert rate_limited_log.options == {"maxOffsetsPerTrigger": "500"}

    collection = open_table(
        spark, "mongodb://db.example/air#readings", stores.document_collection
    )
    assert (collection.options["database"], collection.options["collection"]) == (
        "air",
        "readings",
    )

    hourly_table = open_keyed_table(
        spark, "cassandra://db.example/air#hours", stores.hourly_metrics_table
    )
    assert (hourly_table.options["keyspace"], hourly_table.options["table"]) == (
        "air",
        "hours",
    )
    assert hourly_table.key == ("city_name", "window_start")

    with pytest.raises(ValueError, match="#table"):
        open_table(spark, "jdbc:postgresql://db.example/air", stores.serving_table)


def test_cassandra_ddl_partitions_by_city_and_clusters_by_timestamp_desc(spark):
    statement = build_cassandra_ddl(
        "latest", stores.latest_readings_table(spark, "unused")
    )
    assert "PRIMARY KEY ((city_name), timestamp, station_name)" in statement
    assert statement.endswith("CLUSTERING ORDER BY (timestamp DESC)")
    assert "logged_at" not in statement
