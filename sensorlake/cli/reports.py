"""Commands that query and report on the data stores."""

from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.cli import options
from sensorlake.jobs.lake import read_city_history, storage_report
from sensorlake.jobs.lookups import city_panel
from sensorlake.jobs.reports import REPORTS, deployment_status, run_report
from sensorlake.operators.dashboards import recent_readings
from sensorlake.operators.hourly import recent_windows
from sensorlake.operators.status import with_speed_layer_counts
from sensorlake.plans.catalog import get_all_queries
from sensorlake.reporting import LOG, write_report
from sensorlake.schemas import FORECAST, SERVING
from sensorlake.sources import stores
from sensorlake.sources.addresses import open_keyed_table
from sensorlake.sources.definitions import build_cassandra_ddl, build_postgres_ddl
from sensorlake.sources.deployment import VIEW_NAMES, Deployment
from sensorlake.sources.folders import Location

StoreOverrides = Annotated[
    list | None,
    f"STORE=ADDRESS for stores outside the root, of: {', '.join(VIEW_NAMES)}",
]
ResultDir = Annotated[str | None, "new folder for the whole result, as Parquet"]

_ROWS_IN_DETAIL = 5

# Reports included in the detailed status, mapped to their sort columns.
_DETAILS = {
    "topic_offset_report": ["topic", "log_partition"],
    "city_status_lines": ["position"],
    "forecast_city_summary": ["city"],
    "latest_forecasts": ["position"],
}


def status(
    spark: SparkSession,
    root: options.RootDir,
    elsewhere: StoreOverrides = None,
    detailed: Annotated[
        bool, "add offsets, files, rows and forecasts per city"
    ] = False,
) -> None:
    """Print the data volume of each topic and store; missing stores are reported as empty."""
    deployment = _build_deployment(spark, root, elsewhere)
    write_report("layers", deployment_status(deployment))
    if not detailed:
        return
    for name, sort_cols in _DETAILS.items():
        write_report(
            name.replace("_", " "), run_report(deployment, name).orderBy(*sort_cols)
        )
    lake = deployment.address("lake")
    if Location(spark, lake).exists():
        write_report("lake folders", storage_report(spark, lake).orderBy("city_name"))


def speed_status(
    spark: SparkSession,
    root: options.RootDir,
    elsewhere: StoreOverrides = None,
    city: Annotated[
        str | None, "show only this city, with its newest readings and hours"
    ] = None,
) -> None:
    """Print per-city row counts for the realtime readings and hourly metrics tables."""
    deployment = _build_deployment(spark, root, elsewhere)
    readings_df, hourly_df = deployment.read("latest_readings"), deployment.read(
        "hourly_metrics"
    )
    if city is not None:
        readings_df, hourly_df = (
            df.where(F.col("city_name") == city) for df in (readings_df, hourly_df)
        )
        write_report("newest readings", recent_readings(readings_df, _ROWS_IN_DETAIL))
        write_report("newest hours", recent_windows(hourly_df, _ROWS_IN_DETAIL))
    cities_df = (
        readings_df.select("city_name").union(hourly_df.select("city_name")).distinct()
    )
    write_report(
        "cities",
        with_speed_layer_counts(cities_df, readings_df, hourly_df).orderBy("city_name"),
    )


def speed_lookup(
    spark: SparkSession,
    city: Annotated[str, "the city's exact name"],
    latest: options.LatestReadingsUri,
    hourly: options.HourlyMetricsUri,
    readings: Annotated[int, "how many readings to show"] = 20,
    hours: Annotated[int, "how many hours to show"] = 5,
) -> None:
    """Print a city's latest realtime readings and hourly metrics without a full table scan."""
    panel_df = city_panel(
        open_keyed_table(spark, latest, stores.latest_readings_table),
        open_keyed_table(spark, hourly, stores.hourly_metrics_table),
        city,
        readings,
        hours,
    )
    write_report("newest rows", panel_df.orderBy(F.desc("source"), "position"))


def show(
    spark: SparkSession,
    name: Annotated[str, "one of " + ", ".join(REPORTS)],
    root: options.RootDir,
    elsewhere: StoreOverrides = None,
    output: ResultDir = None,
) -> None:
    """Run a dashboard panel query or a data quality report against the stores."""
    _show_or_write(run_report(_build_deployment(spark, root, elsewhere), name), output)


def show_city(
    spark: SparkSession,
    city: Annotated[str, "the city's exact name"],
    lake: options.LakePath,
    output: ResultDir = None,
) -> None:
    """Read a city's history from the lake, pruning the other cities' partitions."""
    _show_or_write(read_city_history(spark, lake, city), output)


def sql(
    spark: SparkSession,
    statement: Annotated[
        str, "Spark SQL over the views " + ", ".join(VIEW_NAMES.values())
    ],
    root: options.RootDir,
    elsewhere: StoreOverrides = None,
    output: ResultDir = None,
) -> None:
    """Run an ad hoc SQL statement against the stores."""
    _show_or_write(_build_deployment(spark, root, elsewhere).sql(statement), output)


def query(
    spark: SparkSession,
    name: Annotated[str, "one of " + ", ".join(get_all_queries())],
    data: Annotated[str, "folder that holds the datasets"],
    output: ResultDir = None,
) -> None:
    """Run a predefined query against a directory of datasets."""
    if name not in get_all_queries():
        raise ValueError(f"there is no query named {name}")
    _show_or_write(get_all_queries()[name](spark, data), output)


def table_definitions(spark: SparkSession) -> None:
    """Print the DDL for the PostgreSQL and Cassandra tables."""
    for store, schema in {"serving": SERVING, "forecasts": FORECAST}.items():
        LOG.info("-- PostgreSQL\n%s;", build_postgres_ddl(VIEW_NAMES[store], schema))
    keyed_tables = {
        "latest_readings": stores.latest_readings_table,
        "hourly_metrics": stores.hourly_metrics_table,
        "city_gauges": stores.gauge_table,
        "band_changes": stores.band_change_table,
        "live_forecasts": stores.live_forecast_table,
    }
    for name, table_factory in keyed_tables.items():
        LOG.info(
            "-- Cassandra\n%s;", build_cassandra_ddl(name, table_factory(spark, name))
        )


def _build_deployment(
    spark: SparkSession, root: str, elsewhere: list[str] | None
) -> Deployment:
    overrides = [spec.split("=", 1) for spec in elsewhere or []]
    if any(len(pair) != 2 for pair in overrides):
        raise ValueError("a store outside the root is given as STORE=ADDRESS")
    return Deployment(spark, root, dict(overrides))


def _show_or_write(df: DataFrame, output: str | None) -> None:
    """Show the first rows, or write the full result as Parquet if ``output`` is set."""
    if output is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output)
        LOG.info("the result is in %s", output)


COMMANDS = (
    status,
    speed_status,
    speed_lookup,
    show,
    show_city,
    sql,
    query,
    table_definitions,
)
