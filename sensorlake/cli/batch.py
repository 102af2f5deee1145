"""Batch commands that load and export the data stores."""

from typing import Annotated

from pyspark.sql import SparkSession

from sensorlake.cli import options
from sensorlake.forecasting.features import with_row_id
from sensorlake.jobs import exports
from sensorlake.jobs import serving as serving_jobs
from sensorlake.jobs.stations import assign_stations_to_cities
from sensorlake.operators.flatten import filter_by_poll_date
from sensorlake.reporting import LOG, write_report
from sensorlake.schemas import DATASETS
from sensorlake.sources import stores
from sensorlake.sources.addresses import open_keyed_table, open_table, read_serving
from sensorlake.sources.datasets import read_parquet
from sensorlake.sources.lake import read_lake


def sync_serving(
    spark: SparkSession, lake: options.LakePath, table: options.TargetUri
) -> None:
    """Overwrite the serving table with flattened lake data."""
    target = open_table(spark, table, stores.serving_table)
    serving_jobs.sync_serving_table(read_lake(spark, lake), target)


def merge_serving(
    spark: SparkSession,
    lake: options.LakePath,
    table: options.TablePath,
    quarantine: options.QuarantinePath,
    start_from: Annotated[
        str | None, "serving table to load first if the table is new"
    ] = None,
    since: options.Since = None,
) -> None:
    """Upsert lake data into a serving table keyed by city, poll time and station ID."""
    target = stores.keyed_serving_table(spark, table)
    if start_from and not target.exists():
        initial_df = with_row_id(read_serving(spark, start_from))
        quarantine_table = stores.serving_quarantine_table(
            spark, f"{quarantine}/serving"
        )
        serving_jobs.load_keyed_serving_table(initial_df, target, quarantine_table)
    quarantine_table = stores.serving_quarantine_table(spark, f"{quarantine}/lake")
    serving_jobs.merge_lake(
        filter_by_poll_date(read_lake(spark, lake), since), target, quarantine_table
    )
    actions_df = serving_jobs.merge_actions(target)
    filtered_df = (
        actions_df if since is None else actions_df.where(actions_df.timestamp >= since)
    )
    write_report("keys", filtered_df.groupBy("action").count())


def sync_documents(
    spark: SparkSession, lake: options.LakePath, collection: options.TargetUri
) -> None:
    """Overwrite the measurement document collection with flattened lake data."""
    target = open_table(spark, collection, stores.document_collection)
    serving_jobs.sync_documents(read_lake(spark, lake), target)


def backfill_hours(
    spark: SparkSession,
    lake: options.LakePath,
    hourly: options.HourlyMetricsUri,
    since: options.Since = None,
) -> None:
    """Backfill the hourly metrics from the lake."""
    table = open_keyed_table(spark, hourly, stores.hourly_metrics_table)
    serving_jobs.backfill_hourly_metrics(
        filter_by_poll_date(read_lake(spark, lake), since), table
    )


def export_csv(
    spark: SparkSession, serving: options.ServingUri, output: options.OutputDir
) -> None:
    """Export the serving table as CSV with a header."""
    export_table = exports.export_csv(read_serving(spark, serving), output)
    LOG.info("the export is in %s", *export_table.live_folders())


def export_window(
    spark: SparkSession,
    serving: options.ServingUri,
    output: options.OutputDir,
    seed: Annotated[int, "decides which city is drawn"] = 0,
) -> None:
    """Export the latest 24 feature rows of a random city as a single CSV file."""
    window_df = exports.export_recent_window(read_serving(spark, serving), output, seed)
    LOG.info("exported the last window of %s", window_df.first().city_name)


def export_realtime(
    spark: SparkSession,
    latest: options.LatestReadingsUri,
    output: options.OutputDir,
    skipped: options.QuarantinePath,
    hours: Annotated[int, "how far back to export from the newest reading"] = 24,
) -> None:
    """Export recent realtime readings as CSV, with one directory per city."""
    readings_df = open_keyed_table(spark, latest, stores.latest_readings_table).read()
    exports.export_realtime_features(readings_df, output, skipped, hours)


def load_export(
    spark: SparkSession,
    lines: Annotated[str, "Parquet files with the numbered lines of old CSV exports"],
    table: options.TargetUri,
    quarantine: options.QuarantinePath,
) -> None:
    """Append rows from legacy CSV exports to the serving table, quarantining malformed lines."""
    lines_df = read_parquet(spark, lines, DATASETS["export_lines"])
    target = open_table(spark, table, stores.serving_table)
    target.append(exports.load_export_lines(lines_df, quarantine))


def assign_stations(
    spark: SparkSession,
    stations: Annotated[str, "Parquet files with the provider's station directory"],
    cities: Annotated[str, "Parquet files with the configured cities and their bounds"],
    output: options.OutputDir,
) -> None:
    """Assign stations to cities by bounding box and write the mapping for the poller."""
    stations_df = read_parquet(spark, stations, DATASETS["stations"])
    cities_df = read_parquet(spark, cities, DATASETS["cities"])
    assign_stations_to_cities(stations_df, cities_df).write.parquet(output)


COMMANDS = (
    sync_serving,
    merge_serving,
    sync_documents,
    backfill_hours,
    export_csv,
    export_window,
    export_realtime,
    load_export,
    assign_stations,
)
