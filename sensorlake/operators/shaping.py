"""DataFrame helpers shared by most operators."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``; unlike ``dropna``, this pushes down to the scan."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def first_null_label(labels: Mapping[str, str]) -> Column:
    """Return the label of the first null column in ``labels``, or null if there is none."""
    return F.coalesce(
        *[F.when(F.isnull(name), label) for name, label in labels.items()]
    )


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that is computed exactly once per row.

    After a plain ``withColumn``, every filter on the column is pushed down with its own copy of
    the expression. Wrapping it in a generator blocks that predicate pushdown.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def collect_time_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly collect a timestamp aggregate as a literal, so filters on it can be pushed down."""
    micros = df.agg(F.unix_micros(agg_expr)).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def collect_time_value(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate as a UTC datetime, regardless of the system time zone."""
    micros = df.agg(F.unix_micros(agg_expr)).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
