"""Long-term trend statistics over the serving table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.bands import RED_MIN_AQI
from sensorlake.functions.times import epoch_hour
from sensorlake.operators.hourly import aggregate_hourly_aqi
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import MEASURES

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# Theta sketches are exact up to 2**14 distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate readings by city and UTC day, including the most frequent dominant pollutant.

    Grouping sets compute partial aggregates by station and by pollutant in a single scan. These
    are then combined into one row per city and day.
    """
    group_keys = ["city_name", "poll_date"]
    dated_df = filter_not_null(readings, "city_name", "timestamp").withColumns(
        {
            "poll_date": F.to_date("timestamp"),
            "pollutant": F.expr("ifnull(dominant_pollutant, '')"),
        }
    )
    partial_df = dated_df.groupingSets(
        [[*group_keys, "idx"], [*group_keys, "pollutant"]],
        *group_keys,
        "idx",
        "pollutant",
    ).agg(
        F.count("*").alias("readings"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        *[F.sum(name).alias(f"{name}_sum") for name in ("aqi", "pm25")],
        *[F.count(name).alias(f"{name}_count") for name in ("aqi", "pm25")],
    )

    def sum_partials(column: str) -> Column:
        """Sum only the pollutant grouping set to avoid counting each reading twice."""
        return F.sum(F.when(partial_df.pollutant.isNotNull(), F.col(column)))

    pollutant_sort_key = F.expr(
        "if(pollutant != '', struct(-readings, pollutant), NULL)"
    )
    return partial_df.groupBy(*group_keys).agg(
        sum_partials("readings").alias("readings"),
        F.count("idx").alias("stations"),
        F.try_divide(sum_partials("aqi_sum"), sum_partials("aqi_count")).alias(
            "avg_aqi"
        ),
        F.min("min_aqi").alias("min_aqi"),
        F.max("max_aqi").alias("max_aqi"),
        F.try_divide(sum_partials("pm25_sum"), sum_partials("pm25_count")).alias(
            "avg_pm25"
        ),
        F.min_by("pollutant", pollutant_sort_key).alias("leading_pollutant"),
    )


def rolling_day(readings: DataFrame) -> DataFrame:
    """Compute rolling 24-hour AQI statistics per city for each hour with readings."""
    window_24h = Window.partitionBy("city_name").orderBy("hour_no").rangeBetween(-23, 0)
    hourly_df = aggregate_hourly_aqi(readings).withColumn(
        "hour_no", epoch_hour("window_start")
    )
    reading_count = F.sum("aqi_count").over(window_24h)
    return hourly_df.select(
        "city_name",
        "window_start",
        reading_count.alias("readings_24h"),
        (F.sum("aqi_sum").over(window_24h) / reading_count).alias("avg_aqi_24h"),
        F.max("max_aqi").over(window_24h).alias("max_aqi_24h"),
        F.count("*").over(window_24h).cast("int").alias("hours_covered"),
    )


def red_episodes(readings: DataFrame) -> DataFrame:
    """Find each city's episodes of consecutive hours with a mean AQI in the red band."""
    red_hours_df = aggregate_hourly_aqi(readings).where(F.col("avg_aqi") >= RED_MIN_AQI)
    city_window = Window.partitionBy("city_name").orderBy("window_start")
    # Gaps and islands: the hour minus the row number is constant across consecutive hours.
    episode_id = epoch_hour("window_start") - F.row_number().over(city_window)
    return (
        red_hours_df.withColumn("run", episode_id)
        .groupBy("city_name", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.expr("max(window_start) + INTERVAL 1 HOUR AS episode_end"),
            F.expr("CAST(count(*) AS int) AS hours"),
            F.max("avg_aqi").alias("peak_avg_aqi"),
            F.expr("min_by(window_start, struct(-avg_aqi, window_start)) AS peak_hour"),
        )
        .drop("run")
    )


def aqi_correlations(readings: DataFrame) -> DataFrame:
    """Compute each measure's Pearson correlation with AQI per city; null if either is constant."""
    pairs_df = (
        filter_not_null(readings, "city_name")
        .unpivot(["city_name", "aqi"], list(MEASURES), "measure", "value")
        .selectExpr(
            "city_name",
            "measure",
            "if(value IS NULL, NULL, CAST(aqi AS double)) AS y",
            "if(aqi IS NULL, NULL, value) AS x",
        )
    )
    # Floating-point error can give a constant column nonzero variance, so compare min and max.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs_df.groupBy("city_name", "measure").agg(
        F.count("x").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
    )


def aqi_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate each city's median, 95th and 99th percentile AQI using quantile sketches."""
    percentiles = F.percentile_approx("aqi", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return (
        filter_not_null(readings, "city_name", "aqi")
        .groupBy("city_name")
        .agg(F.count("*").alias("readings"), percentiles.alias("p"))
        .selectExpr(
            "city_name", "readings", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
        )
    )


def active_stations(readings: DataFrame) -> DataFrame:
    """Estimate distinct station and measurement counts per UTC day and overall (period "all").

    The overall row merges the daily sketches, so the readings are scanned once. A merged theta
    sketch depends only on the set of values, so input order and duplicates do not affect it.
    """
    distinct_exprs = {
        "stations": "idx",
        "measurements": "idx || ' ' || measurement_time_iso",
    }
    sketches = [
        F.theta_sketch_agg(F.expr(expr), _SKETCH_BITS).alias(name)
        for name, expr in distinct_exprs.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in distinct_exprs
    ]
    return (
        filter_not_null(readings, "timestamp", "idx")
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count("*").alias("readings"), *sketches)
        .rollup("day")
        .agg(F.sum("readings").alias("readings"), *estimates)
        .selectExpr(
            "coalesce(CAST(day AS string), 'all') AS period",
            "readings",
            *distinct_exprs,
        )
    )
