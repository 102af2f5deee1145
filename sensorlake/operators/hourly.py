"""Hourly metrics per city and the views built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import truncate_to_hour
from sensorlake.operators.flatten import flatten_to_serving_rows
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import HOUR_KEY, REALTIME_MEASURES
from sensorlake.session import materialize

# In streaming mode, an hourly window closes once the latest poll time is this far past its end.
WATERMARK_DELAY = "10 minutes"


def hourly_metrics(
    readings: DataFrame,
    measures: Sequence[str] = REALTIME_MEASURES,
    watermark_delay: str = WATERMARK_DELAY,
    **extra_aggregates: Column,
) -> DataFrame:
    """Aggregate batch or streaming readings by city and one-hour tumbling window of poll time.

    Readings with a null city or timestamp are dropped first, so they can't advance the watermark.
    ``record_count`` counts readings and ``aqi_count`` those with a non-null AQI. Each of the
    ``extra_aggregates`` is added as a column named after its keyword.
    """
    valid_readings = filter_not_null(readings, "city_name", "timestamp")
    if valid_readings.isStreaming:
        valid_readings = valid_readings.withWatermark("timestamp", watermark_delay)
    metrics = {
        "avg_aqi": F.avg("aqi"),
        "max_aqi": F.max("aqi"),
        "min_aqi": F.min("aqi"),
        **{f"avg_{measure}": F.avg(measure) for measure in measures},
        "record_count": F.count("*"),
        "aqi_count": F.count("aqi"),
        **extra_aggregates,
    }
    hourly_df = valid_readings.groupBy(
        "city_name", F.window("timestamp", "1 hour")
    ).agg(*[aggregate.alias(name) for name, aggregate in metrics.items()])
    return hourly_df.selectExpr(
        "city_name",
        "window.start AS window_start",
        "window.end AS window_end",
        *metrics,
    )


def aggregate_hourly_aqi(readings: DataFrame) -> DataFrame:
    """Compute AQI count, sum, mean and maximum per city and hour, omitting hours with no AQI.

    The result has at most 8,784 rows per city per year, so windows partitioned by city are safe.
    """
    return (
        filter_not_null(readings, "city_name", "timestamp", "aqi")
        .groupBy("city_name", truncate_to_hour().alias("window_start"))
        .agg(
            F.count("*").alias("aqi_count"),
            F.sum("aqi").alias("aqi_sum"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def merge_layers(lake: DataFrame, speed_hours: DataFrame) -> DataFrame:
    """Merge the lake's history and the speed layer's latest hours into one hourly AQI series.

    The lake's last hour may be incomplete, so the speed layer is used from the start of that hour.
    """

    def tag_layer(hours: DataFrame, layer: str) -> DataFrame:
        tagged_df = hours.withColumn("layer", F.lit(layer))
        return tagged_df.select(
            *HOUR_KEY, "layer", "avg_aqi", "max_aqi", "record_count"
        )

    batch_hours = hourly_metrics(
        flatten_to_serving_rows(lake, measures=()), measures=()
    )
    history = materialize(tag_layer(batch_hours, "batch"))
    cutoff = history.agg(F.max("window_start")).scalar()
    serving_layer = F.when(F.col("window_start") < cutoff, "batch").otherwise("speed")
    combined_df = history.unionByName(tag_layer(speed_hours, "speed"))
    return combined_df.where(F.col("layer") == serving_layer)


def recent_windows(hours: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` hourly windows per city; position 1 is the most recent."""
    return top_n_per_group(
        hours, ["city_name"], [F.desc("window_start")], count
    ).select(
        "city_name", "position", "window_start", "avg_aqi", "max_aqi", "record_count"
    )


def get_city_trends(hours: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Return the hourly AQI for the given cities."""
    filtered_df = hours.where(F.col("city_name").isin(list(cities)))
    return filtered_df.select(*HOUR_KEY, "avg_aqi", "max_aqi")


def compare_cities(hours: DataFrame) -> DataFrame:
    """Roll up hourly metrics per city, weighting mean AQI by ``aqi_count``, not ``record_count``."""
    worst_aqi_order = F.expr(
        "if(avg_aqi IS NULL, NULL, struct(-avg_aqi, window_start))"
    )
    return hours.groupBy("city_name").agg(
        F.count("*").alias("windows"),
        F.sum("record_count").alias("records"),
        F.max("max_aqi").alias("max_aqi"),
        F.min("min_aqi").alias("min_aqi"),
        F.expr("try_divide(sum(avg_aqi * aqi_count), sum(aqi_count)) AS avg_aqi"),
        F.min_by("window_start", worst_aqi_order).alias("worst_hour"),
    )
