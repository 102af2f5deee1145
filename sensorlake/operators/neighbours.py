"""Previous-row (lag) lookups for keys with too many rows for one task.

Each key's rows are split into consecutive blocks. Most lookups stay within a block; only the
boundary rows, the first and last of each block, are windowed across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def filter_with_previous(
    df: DataFrame, key: Sequence[str], block: Column, condition: str
) -> DataFrame:
    """Filter by ``condition``, which can reference the key's preceding row as ``previous``.

    Within a key, ``timestamp`` must be unique and ``block`` must be non-decreasing over time.
    """
    previous_row = F.lag(F.struct([name for name in df.columns if name not in key]))
    block_window = Window.partitionBy(*key, "block").orderBy("timestamp")
    is_boundary = (
        F.lag("timestamp").over(block_window).isNull()
        | F.lead("timestamp").over(block_window).isNull()
    )
    boundary_window = block_boundary_window(key, "block", F.col("at_edge")).orderBy(
        "timestamp"
    )
    return (
        df.withColumn("block", block)
        .withColumns(
            {"previous": previous_row.over(block_window), "at_edge": is_boundary}
        )
        .where(F.col("at_edge") | F.expr(condition))
        .select(
            *df.columns,
            F.coalesce("previous", previous_row.over(boundary_window)).alias("previous")
        )
        .where(condition)
    )


def block_boundary_window(
    key: Sequence[str], block: str, is_boundary: Column
) -> WindowSpec:
    """Return a window that partitions boundary rows by key, and all other rows by key and block."""
    return Window.partitionBy(*key, F.when(~is_boundary, F.col(block)))
