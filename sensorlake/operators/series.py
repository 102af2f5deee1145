"""Skew-resistant row numbering and gap filling for each city's time series.

A city with too many rows for one task is split into consecutive blocks processed independently.
Only one summary row per block is windowed across the city, to propagate counts and fill values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.times import epoch_hour
from sensorlake.operators.ranking import CUMULATIVE_FRAME
from sensorlake.session import default_parallelism, materialize

TASK_ROWS_SETTING = "spark.sensorlake.seriesRowsPerTask"

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 16_000_000

# Blocks are hash-partitioned, which only balances the load if several fit in each task.
_BLOCKS_PER_TASK = 4

_BLOCK_KEY = ("city_name", "block")


def order_and_fill_series(
    readings: DataFrame,
    tiebreak_col: str | None = None,
    fill_cols: Sequence[str] = (),
    city_counts: DataFrame | None = None,
) -> DataFrame:
    """Order each city by ``timestamp``, then ``tiebreak_col``, and fill nulls in ``fill_cols``.

    Adds a 1-based ``position`` and ``series_rows``, the city's row count. Nulls are forward-filled,
    then backward-filled, then set to 0. City and timestamp must not be null.

    Rows are counted per city first, and only cities too large for one task are split. Callers that
    already have a ``count`` per city can pass it as ``city_counts``.
    """
    order_cols = ["timestamp", tiebreak_col] if tiebreak_col else ["timestamp"]
    if city_counts is None:
        city_counts = readings.groupBy("city_name").count()
    total_rows, max_city_rows = (
        city_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    rows_per_task = _rows_per_task(readings.sparkSession, total_rows)
    if max_city_rows <= rows_per_task:
        return _order_and_fill_by_city(readings, order_cols, fill_cols)
    # Safe to collect: each of these cities fills a task, so there are no more of them than tasks.
    large_cities = dict(
        city_counts.where(f"count > {rows_per_task}")
        .select("city_name", "count")
        .collect()
    )
    is_large = F.col("city_name").isin(*large_cities)
    rows_per_block = rows_per_task / _BLOCKS_PER_TASK
    blocks = _assign_blocks(
        readings.where(is_large),
        order_cols,
        sum(large_cities.values()),
        math.ceil(rows_per_block),
    )
    small_city_series = _order_and_fill_by_city(
        readings.where(~is_large), order_cols, fill_cols
    )
    return small_city_series.unionByName(
        _order_and_fill_by_block(blocks, order_cols, fill_cols)
    )


def fill_short_series(
    df: DataFrame, order_col: str, fill_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls like ``order_and_fill_series`` in series known to be short, such as hourly rows."""
    running_window, full_window = _city_windows([order_col])
    return df.withColumns(
        {
            name: _fill_forward_backward(name, name, running_window, full_window)
            for name in fill_cols
        }
    )


def _rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the session's row limit per task, defaulting to rows per core clamped to the bounds."""
    default_limit = min(
        max(total_rows // default_parallelism(spark), _MIN_ROWS_PER_TASK),
        _MAX_ROWS_PER_TASK,
    )
    return int(spark.conf.get(TASK_ROWS_SETTING, str(default_limit)))


def _order_and_fill_by_city(
    readings: DataFrame, order_cols: list[str], fill_cols: Sequence[str]
) -> DataFrame:
    running_window, full_window = _city_windows(order_cols)
    return readings.withColumns(
        {
            name: _fill_forward_backward(name, name, running_window, full_window)
            for name in fill_cols
        }
        | {
            "position": F.count("*").over(running_window),
            "series_rows": F.count("*").over(full_window),
        }
    )


def _assign_blocks(
    readings: DataFrame, order_cols: list[str], total_rows: int, rows_per_block: int
) -> DataFrame:
    """Add a ``block`` number that is non-decreasing within each city's series.

    Blocks span whole hours and are sized by the busiest hour, which needs no shuffle. If a single
    city-hour is already too large, fall back to sampled range partitions, which can also split rows
    with equal timestamps.
    """
    hour = epoch_hour("timestamp")
    max_hourly_rows = (
        readings.groupBy("city_name", hour).count().agg(F.max("count")).first()[0]
    )
    if max_hourly_rows <= rows_per_block:
        return readings.withColumn(
            "block", F.floor(hour / (rows_per_block // max_hourly_rows))
        )
    partitioned = readings.repartitionByRange(
        math.ceil(total_rows / rows_per_block), "city_name", *order_cols
    )
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def _order_and_fill_by_block(
    blocks: DataFrame, order_cols: list[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Number and fill each block, starting from a seed row that summarizes the preceding blocks.

    This shuffles and sorts the readings only once and avoids a join.
    """
    seeded = blocks.unionByName(
        _build_seed_rows(blocks, order_cols, fill_cols), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy(*order_cols)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    fill_exprs = {
        name: F.last(name, ignorenulls=True).over(running_window) for name in fill_cols
    }
    numbering_exprs = {
        "position": F.max("position").over(running_window)
        + F.count("timestamp").over(running_window),
        "series_rows": F.max("series_rows").over(running_window),
    }
    return (
        seeded.withColumns(fill_exprs | numbering_exprs)
        .where("timestamp IS NOT NULL")
        .drop("block")
    )


def _build_seed_rows(
    blocks: DataFrame, order_cols: list[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Build one seed row per block with its position offset and fill values for its leading nulls.

    Seed rows have no timestamp, so they sort first.
    """
    preceding_window, full_window = _city_windows(["block"], up_to=-1)
    return _summarize_blocks(blocks, order_cols, fill_cols).select(
        *_BLOCK_KEY,
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("position"),
        F.sum("count").over(full_window).alias("series_rows"),
        *[
            _fill_forward_backward(
                f"last_{name}", f"first_{name}", preceding_window, full_window
            ).alias(name)
            for name in fill_cols
        ],
    )


def _summarize_blocks(
    blocks: DataFrame, order_cols: list[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Return each block's row ``count`` and the first and last non-null value of each fill column.

    The order columns are aggregated one at a time, least significant first. Comparing them
    together as a struct would turn the hash aggregation into a sort aggregation.
    """
    if not fill_cols:
        return blocks.groupBy(*_BLOCK_KEY).count()
    first_aliases = {f"first_{name}": name for name in fill_cols}
    last_aliases = {f"last_{name}": name for name in fill_cols}
    alias_exprs = [
        f"{name} AS {alias}" for alias, name in (first_aliases | last_aliases).items()
    ]
    summaries = blocks.selectExpr("*", "1 AS count", *alias_exprs)
    remaining_cols = list(order_cols)
    while remaining_cols:
        order_col = remaining_cols.pop()
        summaries = summaries.groupBy(*_BLOCK_KEY, *remaining_cols).agg(
            F.sum("count").alias("count"),
            *[
                F.expr(
                    f"min_by({alias}, if({alias} IS NULL, NULL, {order_col})) AS {alias}"
                )
                for alias in first_aliases
            ],
            *[
                F.expr(
                    f"max_by({alias}, if({alias} IS NULL, NULL, {order_col})) AS {alias}"
                )
                for alias in last_aliases
            ],
        )
    return summaries


def _city_windows(
    order_cols: list[str], up_to: int = 0
) -> tuple[WindowSpec, WindowSpec]:
    """Return two per-city windows: one ending at row offset ``up_to``, and one unbounded."""
    city_window = Window.partitionBy("city_name").orderBy(*order_cols)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return city_window.rowsBetween(start, up_to), city_window.rowsBetween(start, end)


def _fill_forward_backward(
    ffill_col: str, bfill_col: str, running_window: WindowSpec, full_window: WindowSpec
) -> Column:
    """Forward-fill, then backward-fill leading nulls with the city's first non-null value, or 0."""
    forward_filled = F.last(ffill_col, ignorenulls=True).over(running_window)
    return F.coalesce(
        forward_filled,
        F.first(bfill_col, ignorenulls=True).over(full_window),
        F.lit(0.0),
    )
