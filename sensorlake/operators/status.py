"""Row counts for each data layer."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import truncate_to_hour
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.operators.messages import parse_flat_readings, filter_by_topic
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import REALTIME_KEY, TOPICS


def get_layer_status(
    messages: DataFrame,
    lake: DataFrame,
    serving: DataFrame,
    forecasts: DataFrame,
    realtime_tables: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return the row count of each topic and table.

    ``realtime_tables`` holds the stored latest readings and hourly metrics. If omitted, their
    counts are what the tables will hold once they have caught up with ``messages``.
    """
    tables = {"lake": lake, "serving": serving, "forecasts": forecasts}
    if realtime_tables:
        tables["latest_readings"], tables["hourly_windows"] = realtime_tables
    topic_counts = [
        F.count_if(F.col("topic") == topic).alias(topic) for topic in TOPICS
    ]
    totals = [messages.agg(*topic_counts)]
    totals += [df.agg(F.count("*").alias(name)) for name, df in tables.items()]
    if not realtime_tables:
        totals.append(_compute_realtime_totals(filter_by_topic(messages)))
    unpivoted = [total.unpivot([], None, "item", "row_count") for total in totals]
    return reduce(DataFrame.unionByName, unpivoted).withColumn(
        "has_data", F.col("row_count") > 0
    )


def with_speed_layer_counts(
    cities: DataFrame, latest_readings: DataFrame, hourly_metrics: DataFrame
) -> DataFrame:
    """Add per-city counts and the latest reading time from the two realtime tables to ``cities``."""
    readings = latest_readings.selectExpr("city_name", "timestamp")
    hourly_counts = hourly_metrics.selectExpr("city_name", "record_count")
    city_stats = (
        readings.unionByName(hourly_counts, allowMissingColumns=True)
        .groupBy("city_name")
        .agg(
            F.count("timestamp").alias("latest_count"),
            F.count("record_count").alias("window_count"),
            F.sum("record_count").alias("message_count"),
            F.max("timestamp").alias("newest_reading"),
        )
    )
    count_cols = ["latest_count", "window_count", "message_count"]
    return cities.join(hint_shuffle_join(city_stats), "city_name", "left").fillna(
        0, count_cols
    )


def _compute_realtime_totals(messages: DataFrame) -> DataFrame:
    valid_readings = filter_not_null(
        parse_flat_readings(messages, measures=()), "city_name", "timestamp"
    )
    return (
        valid_readings.select(*REALTIME_KEY)
        .distinct()
        .groupBy("city_name", truncate_to_hour())
        .agg(F.count("station_name").alias("readings"))
        .selectExpr(
            "coalesce(sum(readings), 0) AS latest_readings",
            "count(*) AS hourly_windows",
        )
    )
