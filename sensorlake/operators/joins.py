"""Join helpers for large inputs and skewed keys.

By default, Spark decides what to broadcast from an estimate based on compressed file sizes, and can
even pick the larger side. Every join in this library therefore sets its strategy through this module.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from sensorlake.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.sensorlake.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 10 * 2**20
_BYTES_PER_FIELD = 8
_SALTS_PER_PARTITION = 4

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint. Use when both sides grow with the data and no key is skewed."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the broadcast limit, otherwise a sort-merge join.

    Pass a stored or materialized table, so that it is cheap to read twice and, if it is too large
    to broadcast, adaptive query execution can split skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else hint_shuffle_join(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit. Runs a Spark job."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()[
        0
    ]
    return (estimated_bytes or 0) <= limit_bytes


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes.

    Nested values use their JSON size, doubled to account for stored lengths and offsets.
    """
    content_bytes = F.lit(0)
    if isinstance(field.dataType, StringType | BinaryType):
        content_bytes = F.octet_length(field.name)
    elif not isinstance(field.dataType, AtomicType):
        content_bytes = 2 * F.octet_length(F.to_json(field.name)).cast("long")
    return F.coalesce(content_bytes, F.lit(0)) + _BYTES_PER_FIELD


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window over ``key``.

    Groups are salted by hashing the ``salt_by`` column, so the final merge handles only one partial
    aggregate per salt.
    """
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), num_salts))
    partial_aggregates = salted_df.groupBy(key, "salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(key)
    merged_aggregates = partial_aggregates.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(hint_shuffle_join(merged_aggregates), [key, "salt"]).drop(
        "salt"
    )
