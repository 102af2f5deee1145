"""Lake reports on data beyond the serving columns: all sensors, agencies and provider forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json_text import (
    allow_duplicate_keys,
    extract_valid_object,
    parse_json_object,
)
from sensorlake.functions.numbers import error_metrics
from sensorlake.functions.times import parse_date, poll_time
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.operators.shaping import compute_once, filter_not_null
from sensorlake.schemas import SENSOR_KEYS, struct_of
from sensorlake.session import default_parallelism, shuffle_partitions

# A variant cast nulls only the parts that don't match the schema, and preserves JSON number types.
_DAILY_FORECAST_SCHEMA = (
    "map<string, array<struct<day: string, avg: variant, max: variant, min: variant>>>"
)


def sensor_completeness(lake: DataFrame) -> DataFrame:
    """Return completeness, value statistics and a ``served`` flag per city and sensor key.

    Each input row is counted under its first sensor (null if it has none), so the same scan also
    gives each city's row count.
    """
    sensor_stats = (
        filter_not_null(lake, "city_name")
        .selectExpr("city_name", "posexplode_outer(iaqi) AS (place, sensor, reading)")
        .groupBy("city_name", "sensor")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS first_in_rows"),
            F.count("reading.v").alias("value_count"),
            F.min("reading.v").alias("min_value"),
            F.max("reading.v").alias("max_value"),
            F.avg("reading.v").alias("avg_value"),
        )
    )
    city_row_count = F.sum("first_in_rows").over(Window.partitionBy("city_name"))
    return sensor_stats.select(
        "city_name",
        "sensor",
        "value_count",
        (F.col("value_count") / city_row_count).alias("completeness"),
        "min_value",
        "max_value",
        "avg_value",
        F.col("sensor").isin(*SENSOR_KEYS.values()).alias("served"),
    ).where("sensor IS NOT NULL")


def agency_coverage(lake: DataFrame) -> DataFrame:
    """Count readings, stations and cities per agency, deduplicating attributions within a row."""
    attributions = lake.select(
        "idx", "city_name", "attributions", poll_time()
    ).selectExpr(
        "idx",
        "city_name",
        "timestamp",
        "explode(array_distinct(attributions.name)) AS agency",
    )
    station_stats = (
        filter_not_null(attributions, "agency")
        .groupBy("agency", "idx", "city_name")
        .agg(F.count("*").alias("readings"), F.max("timestamp").alias("last_polled"))
    )
    return station_stats.groupBy("agency").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("idx").alias("stations"),
        F.count_distinct("city_name").alias("cities"),
        F.max("last_polled").alias("last_polled"),
    )


def newest_outlooks(lake: DataFrame) -> DataFrame:
    """Return the provider's latest forecast per station, pollutant and day.

    Stations repeat the same forecast JSON across polls, so it is deduplicated before parsing.
    """
    raw_forecasts = (
        filter_not_null(_with_daily_forecast(lake), "idx", "timestamp", "daily")
        .groupBy("idx", "daily")
        .agg(F.max("timestamp").alias("polled_at"))
    )
    key_cols = ["idx", "pollutant", "outlook_date"]
    order_cols = ["polled_at", "avg_value", "max_value", "min_value"]
    return get_latest_per_key(
        _explode_forecast_entries(raw_forecasts).select(*key_cols, *order_cols),
        key_cols,
        order_cols,
    )


def outlook_accuracy(lake: DataFrame) -> DataFrame:
    """Compute error metrics for the provider's pm25 forecasts per city and lead time in days.

    A forecast counts once per poll date, however many stations repeat it.
    """
    readings = filter_not_null(_with_daily_forecast(lake), "city_name", "timestamp")
    poll_date = F.to_date("timestamp")
    observed = readings.groupBy("city_name", poll_date.alias("outlook_date")).agg(
        F.expr("avg(iaqi['pm25'].v) AS observed")
    )
    raw_forecasts = filter_not_null(readings, "daily").select(
        "city_name", poll_date.alias("poll_date"), "daily"
    )
    forecasts = (
        _explode_forecast_entries(raw_forecasts.distinct())
        .where("pollutant = 'pm25' AND outlook_date >= poll_date")
        .select("city_name", "poll_date", "outlook_date", "avg_value")
        .distinct()
    )
    return (
        forecasts.join(
            hint_shuffle_join(observed), ["city_name", "outlook_date"], "left"
        )
        .selectExpr("*", "avg_value - observed AS error")
        .groupBy(
            "city_name", F.datediff("outlook_date", "poll_date").alias("lead_days")
        )
        .agg(
            F.count("*").alias("outlooks"),
            F.count("error").alias("scored"),
            *error_metrics("error"),
        )
        .drop("rmse")
    )


def _with_daily_forecast(lake: DataFrame) -> DataFrame:
    return lake.select("*", poll_time(), F.expr("forecast['daily'] AS daily"))


def _explode_forecast_entries(raw_forecasts: DataFrame) -> DataFrame:
    """Explode the ``daily`` JSON into one row per entry with a valid date and an integer mean.

    Repartitions explicitly: the JSON compresses so well that Spark would otherwise parse it all in
    a few tasks.
    """
    spark = raw_forecasts.sparkSession
    allow_duplicate_keys(spark)
    num_partitions = max(default_parallelism(spark), shuffle_partitions(spark))
    repartitioned = raw_forecasts.repartition(
        num_partitions, F.xxhash64(*raw_forecasts.columns)
    )
    forecast = F.try_variant_get(F.try_parse_json("daily"), "$", _DAILY_FORECAST_SCHEMA)
    entries = (
        compute_once(
            repartitioned, "scan", parse_json_object(F.col("daily"), struct_of())
        )
        .where(extract_valid_object(F.col("scan")).isNotNull())
        .select("*", F.explode(forecast).alias("pollutant", "days"))
        .selectExpr("*", "inline(days)")
    )
    value_cols = [
        _variant_to_int(name).alias(f"{name}_value") for name in ("avg", "max", "min")
    ]
    entry = F.struct(parse_date("day").alias("outlook_date"), *value_cols)
    passthrough_cols = [name for name in raw_forecasts.columns if name != "daily"]
    typed_entries = compute_once(entries, "entry", entry).select(
        *passthrough_cols, "pollutant", "entry.*"
    )
    return filter_not_null(typed_entries, "outlook_date", "avg_value")


def _variant_to_int(variant_col: str) -> Column:
    """Cast a variant to int only if it is a JSON integer; a plain cast also accepts 12.5 and "12"."""
    return F.when(
        F.schema_of_variant(variant_col) == "BIGINT",
        F.try_variant_get(variant_col, "$", "int"),
    )
