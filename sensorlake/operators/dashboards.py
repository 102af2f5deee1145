"""Dashboard panel queries and per-city summaries over the serving table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.bands import aqi_band
from sensorlake.functions.numbers import mean_half_away, mean_half_up
from sensorlake.functions.times import timestamp_literal
from sensorlake.operators.messages import deduplicate_readings
from sensorlake.operators.ranking import (
    get_latest_per_key,
    with_global_rank,
    top_n_overall,
    top_n_per_group,
)
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import MEASURES

# All stations in a poll share its timestamp, so load order breaks ties.
_RECENCY_COLUMNS = ("timestamp", "row_id")
_MESSAGES_PER_SEGMENT = 2**20


def city_summary(readings: DataFrame) -> DataFrame:
    """Summarize record count, AQI and time range per city, ranked by descending mean AQI."""
    city_stats = readings.groupBy("city_name").agg(
        F.count("*").alias("records"),
        mean_half_away("aqi", decimals=1).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("latest"),
    )
    summary = with_global_rank(
        city_stats, [F.desc_nulls_last("avg_aqi"), F.asc_nulls_last("city_name")]
    )
    return summary.withColumn("total_records", summary.agg(F.sum("records")).scalar())


def document_summary(documents: DataFrame) -> DataFrame:
    """Summarize measurement document count and AQI per city, ranked by descending count."""
    city_stats = documents.groupBy("city_name").agg(
        F.count("*").alias("documents"),
        mean_half_up("aqi").cast("int").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
    )
    return with_global_rank(
        city_stats, [F.desc("documents"), F.asc_nulls_last("city_name")]
    )


def status_lines(readings: DataFrame) -> DataFrame:
    """Format one status report line per city, ranked by descending record count.

    The line is null if the city has a null name or no AQI values.
    """
    city_stats = readings.groupBy("city_name").agg(
        F.count("*").alias("records"),
        mean_half_away("aqi").cast("long").alias("avg_aqi"),
    )
    line_sql = "'  ' || city_name || ': ' || records || ' records (avg AQI: ' || avg_aqi || ')'"
    lines = city_stats.select("city_name", "records", F.expr(line_sql).alias("line"))
    return with_global_rank(lines, [F.desc("records"), F.asc_nulls_last("city_name")])


def count_rows_per_city(df: DataFrame, city_col: str = "city_name") -> DataFrame:
    """Count rows per city, sorted by descending count."""
    return (
        df.groupBy(city_col)
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_last(city_col))
    )


def aqi_trend(
    readings: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Compute mean AQI per city and poll time; ``start`` and ``end`` are optional, inclusive bounds."""
    filtered_df = filter_not_null(readings, "timestamp")
    if start is not None:
        filtered_df = filtered_df.where(F.col("timestamp") >= timestamp_literal(start))
    if end is not None:
        filtered_df = filtered_df.where(F.col("timestamp") <= timestamp_literal(end))
    return filtered_df.groupBy("timestamp", "city_name").agg(
        F.avg("aqi").alias("avg_aqi")
    )


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each city."""
    projected_df = readings.select(
        "city_name", "row_id", "timestamp", "station_name", "aqi", "pm25"
    )
    return get_latest_per_key(
        filter_not_null(projected_df, "timestamp"), ["city_name"], _RECENCY_COLUMNS
    )


def newest_readings(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` readings across all cities."""
    projected_df = readings.select(
        "row_id", "timestamp", "city_name", "station_name", "aqi", "pm25"
    )
    return top_n_overall(
        filter_not_null(projected_df, "timestamp"),
        [F.desc(name) for name in _RECENCY_COLUMNS],
        count,
    )


def recent_readings(latest_readings: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` rows per city from the realtime readings table."""
    return top_n_per_group(
        latest_readings, ["city_name"], _newest_first(), count
    ).select("city_name", "position", "timestamp", "station_name", "aqi", "pm25")


def recent_logged_readings(messages: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` readings per city from keyed messages, removing duplicates.

    A reading in its city's top N is also in the top N of its log segment, so each segment is
    prefiltered before deduplication. Partitioning by segment also limits skew when a reading has
    been resent many times.
    """
    segment = F.expr(f"log_offset DIV {_MESSAGES_PER_SEGMENT}")
    segment_window = Window.partitionBy("city_name", "log_partition", segment).orderBy(
        _newest_first()
    )
    ranked_df = messages.withColumn("place", F.dense_rank().over(segment_window))
    return recent_readings(
        deduplicate_readings(ranked_df.where(F.col("place") <= count)), count
    )


def station_board(readings: DataFrame) -> DataFrame:
    """Return each named station's latest reading with its AQI band; nulls aren't filled."""
    station_key = ["city_name", "station_name"]
    latest_df = get_latest_per_key(
        filter_not_null(readings, *station_key, "timestamp"),
        station_key,
        _RECENCY_COLUMNS,
    )
    return latest_df.select(
        *station_key, "timestamp", "idx", "aqi", aqi_band().alias("band"), *MEASURES
    )


def city_gauges(latest_polls: DataFrame) -> DataFrame:
    """Compute mean AQI, AQI band and worst station from the readings of one poll per city."""
    worst_aqi_order = F.expr(
        "if(aqi IS NULL, NULL, struct(-CAST(aqi AS bigint), station_name))"
    )
    city_stats = latest_polls.groupBy("city_name").agg(
        F.max("timestamp").alias("polled_at"),
        F.count("*").alias("stations"),
        F.avg("aqi").alias("avg_aqi"),
        F.min_by("station_name", worst_aqi_order).alias("worst_station"),
    )
    return city_stats.withColumn("band", aqi_band("avg_aqi"))


def band_counts(readings: DataFrame) -> DataFrame:
    """Compute the count and share of each city's readings in each AQI band."""
    city_total = F.sum("readings").over(Window.partitionBy("city_name"))
    return (
        readings.groupBy("city_name", aqi_band().alias("band"))
        .agg(F.count("*").alias("readings"))
        .withColumn("share", F.col("readings") / city_total)
    )


def pm25_heatmap(readings: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by city and UTC hour of the day."""
    return (
        filter_not_null(readings, "timestamp")
        .groupBy("city_name", F.expr("hour(timestamp) AS hour_of_day"))
        .agg(F.count("pm25").alias("pm25_count"), F.avg("pm25").alias("avg_pm25"))
    )


def _newest_first() -> list[Column]:
    return [F.desc("timestamp"), F.asc("station_name")]
