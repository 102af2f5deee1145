"""Retention jobs that delete expired rows. Only day partitions with expired rows are modified.

A fully expired partition is dropped from the table's manifest, and only the cutoff day's partition
is rewritten. Superseded files are deleted if this process wrote them; the rest are listed by
``Table.superseded_folders`` for the storage owner to clean up.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import to_utc, timestamp_literal, add_hours
from sensorlake.operators.shaping import collect_time_literal
from sensorlake.reporting import LOG
from sensorlake.schemas import LONG, TEXT, struct_of
from sensorlake.session import materialize
from sensorlake.sources import stores
from sensorlake.sources.datasets import create_small_df
from sensorlake.sources.lake import lake_table
from sensorlake.sources.tables import PartitionedTable, KeyedTable

RETAINED_STORES = {
    "lake": lake_table,
    "serving": stores.stored_serving_table,
    "latest_readings": stores.latest_readings_table,
    "hourly_metrics": stores.hourly_metrics_table,
}

# A realtime row's TTL starts when its last message arrives. Backfilled hours have no arrival time.
_LAST_WRITE_TIME_EXPRS = {
    "latest_readings": "logged_at",
    "hourly_metrics": "coalesce(logged_at, window_end)",
}

_RETENTION_REPORT_SCHEMA = struct_of(
    store=TEXT,
    removed=LONG,
    kept=LONG,
    oldest_kept=LONG,
    bytes_before=LONG,
    bytes_after=LONG,
)


def open_retained_stores(spark: SparkSession, root: str) -> dict[str, PartitionedTable]:
    """Return the stores under ``root`` that are subject to retention, keyed by name."""
    return {
        name: factory(spark, f"{root}/{name}")
        for name, factory in RETAINED_STORES.items()
    }


def remove_expired(
    store: str, table: PartitionedTable, now: datetime, period: timedelta
) -> int:
    """Delete rows past the retention ``period`` and return the count. Undated rows are retained.

    Historical rows expire if polled strictly before the cutoff; realtime rows expire if last
    written at or before it.
    """
    cutoff = to_utc(now) - period
    if store in _LAST_WRITE_TIME_EXPRS:
        return table.remove(
            F.expr(_LAST_WRITE_TIME_EXPRS[store]) <= timestamp_literal(cutoff)
        )
    return table.remove(
        F.expr(table.time) < timestamp_literal(cutoff), last_day=str(cutoff.date())
    )


def reclaim_storage(
    tables: Mapping[str, PartitionedTable],
    now: datetime | None,
    periods: Mapping[str, timedelta],
) -> DataFrame:
    """Apply each store's retention period, vacuum superseded files and report on the stored data.

    No rows are deleted from a store without a period, or from any store if ``now`` is None. Each
    store is updated in a single commit, so an interrupted run leaves all stores readable, and a
    repeated run writes nothing.
    """
    if unknown := set(periods) - set(tables):
        raise ValueError(
            f"unknown store {min(unknown)!r}; choose from {', '.join(tables)}"
        )
    report_rows = []
    for store, table in tables.items():
        bytes_before = table.stored_bytes()
        removed_count = 0
        if now is not None and store in periods:
            removed_count = remove_expired(store, table, now, periods[store])
        table.free_superseded()
        if stale_folders := table.superseded_folders():
            LOG.warning(
                "%s keeps %d superseded folders that other runs wrote",
                store,
                len(stale_folders),
            )
        retained_stats = (
            table.read()
            .selectExpr("count(*)", f"unix_micros(min({table.time}))")
            .first()
        )
        report_rows.append(
            (store, removed_count, *retained_stats, bytes_before, table.stored_bytes())
        )
    report_df = create_small_df(
        next(iter(tables.values())).spark, report_rows, _RETENTION_REPORT_SCHEMA
    )
    return report_df.withColumn("oldest_kept", F.timestamp_micros("oldest_kept"))


def apply_retention(
    table: PartitionedTable, days: int = 30, as_of: datetime | None = None
) -> DataFrame:
    """Delete readings more than ``days`` days before ``as_of``, retaining null timestamps.

    ``as_of`` defaults to the latest reading's timestamp. Returns removed and kept counts per city.
    """
    end_time = (
        collect_time_literal(table.read(), F.max("timestamp"))
        if as_of is None
        else timestamp_literal(as_of)
    )
    removed_counts_df = _delete_and_count(
        table, F.col("timestamp") < add_hours(end_time, -24 * days)
    )
    return _summarize_retention_by_city(table, removed_counts_df)


def expire_readings(
    table: KeyedTable, now: Column, hours_to_live: int = 24
) -> DataFrame:
    """Delete expired realtime readings and compact the table to the latest version of each key.

    A key expires ``hours_to_live`` hours after its last message arrived, regardless of poll time.
    Returns live and expired counts per city.
    """
    removed_counts_df = _delete_and_count(
        table, F.col("logged_at") <= add_hours(now, -hours_to_live)
    )
    table.compact()
    return _summarize_retention_by_city(table, removed_counts_df).selectExpr(
        "city_name", "kept AS live", "removed AS expired", "oldest_kept AS oldest_live"
    )


def _delete_and_count(table: PartitionedTable, is_expired: Column) -> DataFrame:
    removed_counts_df = materialize(
        table.read(bookkeeping=True).where(is_expired).groupBy("city_name").count()
    )
    table.remove(is_expired)
    return removed_counts_df


def _summarize_retention_by_city(
    table: PartitionedTable, removed_counts_df: DataFrame
) -> DataFrame:
    retained_df = table.read().selectExpr("city_name", "timestamp", "true AS stayed")
    return (
        retained_df.unionByName(removed_counts_df, allowMissingColumns=True)
        .groupBy("city_name")
        .agg(
            F.expr("coalesce(sum(count), 0) AS removed"),
            F.expr("count_if(stayed) AS kept"),
            F.expr("count_if(stayed AND timestamp IS NULL) AS undated"),
            F.expr("min(timestamp) AS oldest_kept"),
        )
    )
