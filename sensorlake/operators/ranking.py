"""Skew-resistant latest-per-key, top-k and ranking operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import literal_array
from sensorlake.session import materialize

SortOrder = Sequence[Column | str]

# The window frame from a partition's first row to the current one.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def top_n_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: SortOrder,
    n: int,
    numbered: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the ``numbered`` column.

    For ``n`` up to 1000 Spark plans a partial WindowGroupLimit: every task limits each key to ``n``
    rows before the shuffle, so hot keys don't skew it.
    """
    position = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn(numbered, position).where(F.col(numbered) <= n)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_cols`` per key, treating nulls as lowest."""
    return get_earliest_per_key(df, key_cols, [F.desc(name) for name in order_cols])


def get_earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: SortOrder
) -> DataFrame:
    """Return the full row that sorts first by ``order_cols`` per key."""
    return top_n_per_group(df, key_cols, order_cols, 1, numbered="_place").drop(
        "_place"
    )


def top_n_overall(df: DataFrame, order_cols: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``; only these go to a single partition."""
    top_rows = df.orderBy(*order_cols).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("position"), "*"
    )


def with_running_total(
    df: DataFrame, order_cols: SortOrder, amount: Column | str
) -> DataFrame:
    """Add the running total (``so_far``) and grand ``total`` of the integer column ``amount``.

    ``order_cols`` must have no ties. Rows are range-partitioned, and only one sum per partition is
    collected. The range bounds are sampled, so the partitions are materialized to keep them stable
    across both passes.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "range_no", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    range_sums = dict(materialized.groupBy("range_no").agg(F.sum(amount)).collect())
    ordered_sums = [
        range_sums.get(range_no) or 0
        for range_no in range(max(range_sums, default=0) + 1)
    ]
    *offsets, total = accumulate(ordered_sums, initial=0)
    range_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_cols)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    running_total = F.get(literal_array(offsets, "long"), "range_no") + F.sum(
        amount
    ).over(range_window)
    total_cols = {"so_far": running_total, "total": F.lit(total).cast("long")}
    return materialized.withColumns(total_cols).drop("range_no")


def with_global_rank(df: DataFrame, order_cols: SortOrder) -> DataFrame:
    """Add a global 1-based ``position`` ordered by ``order_cols``, which must have no ties."""
    ranked = with_running_total(df, order_cols, F.lit(1))
    return ranked.select(*df.columns, ranked.so_far.cast("int").alias("position"))
