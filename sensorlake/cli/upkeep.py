"""Maintenance commands for the data stores."""

from datetime import UTC, datetime
from typing import Annotated

from pyspark.sql import SparkSession

from sensorlake.cli import options
from sensorlake.functions.times import timestamp_literal
from sensorlake.jobs import lake as lake_jobs
from sensorlake.jobs import retention
from sensorlake.jobs.quarantine import quarantine_messages
from sensorlake.reporting import LOG, write_report
from sensorlake.schemas import struct_of
from sensorlake.sources import stores
from sensorlake.sources.addresses import open_log
from sensorlake.sources.lake import lake_table
from sensorlake.sources.tables import KeyedTable, Table


def check_messages(
    spark: SparkSession, log: options.LogUri, quarantine: options.QuarantinePath
) -> None:
    """Quarantine messages in the log that have no valid key."""
    table = stores.message_quarantine_table(spark, quarantine)
    quarantine_messages(open_log(spark, log).read(), table)


def reclaim_storage(
    spark: SparkSession,
    root: options.RootDir,
    keep: options.RetentionSpecs = None,
    as_of: Annotated[datetime | None, "UTC time to count back from, if not now"] = None,
) -> None:
    """Apply each store's retention period; stores without one retain all data.

    Files written by other runs are never deleted; use list-superseded to find those that can be.
    """
    tables = retention.open_retained_stores(spark, root)
    now = as_of or datetime.now(UTC)
    write_report(
        "stores",
        retention.reclaim_storage(tables, now, options.parse_retention_periods(keep)),
    )


def apply_retention(
    spark: SparkSession,
    table: options.TablePath,
    days: Annotated[int, "how many days of readings stay"] = 30,
    as_of: Annotated[
        datetime | None, "UTC time to count back from, if not the newest"
    ] = None,
) -> None:
    """Delete readings older than the retention period from the serving table."""
    target = stores.stored_serving_table(spark, table)
    if not target.exists():
        raise FileNotFoundError(f"there is no serving table at {table}")
    write_report("rows per city", retention.apply_retention(target, days, as_of))


def expire_readings(
    spark: SparkSession,
    table: options.TablePath,
    hours: Annotated[int, "how long a reading lives after it was last written"] = 24,
    as_of: Annotated[datetime | None, "UTC time to count back from, if not now"] = None,
) -> None:
    """Apply a time to live (TTL) to the realtime readings table."""
    now = timestamp_literal(as_of or datetime.now(UTC))
    write_report(
        "readings per city",
        retention.expire_readings(_open_keyed_table(spark, table), now, hours),
    )


def compact_table(spark: SparkSession, table: options.TablePath) -> None:
    """Compact each day's upserts in a keyed table so that reads need no shuffle."""
    _open_keyed_table(spark, table).compact()


def compact_lake(spark: SparkSession, lake: options.LakePath) -> None:
    """Compact the lake's small files by city and day. Safe to run concurrently with ingestion."""
    table = lake_table(spark, lake)
    if not table.exists():
        raise FileNotFoundError(f"there is no lake at {lake}")
    table.compact()


def import_lake(
    spark: SparkSession,
    source: Annotated[str, "Parquet files of nested readings, or another lake"],
    lake: options.LakePath,
) -> None:
    """Overwrite a lake with the source rows, compacted into a few files per city and day."""
    lake_jobs.rewrite_lake(spark, source, lake)


def list_superseded(
    spark: SparkSession, tables: Annotated[list, "folders of tables"]
) -> None:
    """List directories superseded by later writes; they can be deleted once no reader is active."""
    for path in tables:
        for superseded_dir in Table(spark, path, struct_of()).superseded_folders():
            LOG.info("%s", superseded_dir)


def _open_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    table = KeyedTable.stored_at(spark, path)
    if table is None:
        raise FileNotFoundError(f"there is no keyed table at {path}")
    return table


COMMANDS = (
    check_messages,
    reclaim_storage,
    apply_retention,
    expire_readings,
    compact_table,
    compact_lake,
    import_lake,
    list_superseded,
)
