"""Query the append-only forecast table and parse the external scorer output that feeds it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import error_metrics
from sensorlake.functions.times import truncate_to_hour, micros_between, add_hours
from sensorlake.operators.hourly import aggregate_hourly_aqi
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.operators.ranking import top_n_overall
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import HORIZON

_MICROS_PER_HOUR = 3_600_000_000

# Up to nine digits before the decimal point always fit in the table's integer column.
_NUMBER_PATTERN = r"[ \t\r\n]*[+-]?[0-9]{1,9}(?:\.[0-9]+)?[ \t\r\n]*"
_SCORER_OUTPUT_PATTERN = r"\A" + ",".join([_NUMBER_PATTERN] * HORIZON) + r"\z"

# Only the first decimal place affects rounding to an integer, so later digits are ignored.
_ONE_DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9])?"


def forecasts_per_city(forecasts: DataFrame) -> DataFrame:
    """Return the forecast count and target time range for each city."""
    city_stats = forecasts.groupBy("city").agg(
        F.count("*").alias("forecasts"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )
    return city_stats.withColumn(
        "total_forecasts", forecasts.agg(F.count("*")).scalar()
    )


def furthest_forecasts(forecasts: DataFrame, count: int = 18) -> DataFrame:
    """Return the ``count`` forecasts with the latest target times."""
    projected_df = forecasts.select("id", "city", "aqi", "timestamp")
    return top_n_overall(projected_df, [F.desc("timestamp"), F.desc("id")], count)


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per city and target hour, with the version count and AQI spread."""
    return (
        forecasts.groupBy("city", truncate_to_hour().alias("forecast_hour"))
        .agg(
            F.expr("max(struct(created_at, id, aqi)) AS newest"),
            F.count("*").alias("versions"),
            F.expr("CAST(max(aqi) AS bigint) - min(aqi) AS aqi_spread"),
        )
        .select("*", "newest.*")
        .select(
            "city", "forecast_hour", "id", "aqi", "created_at", "versions", "aqi_spread"
        )
    )


def accuracy_by_lead(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute forecast errors per city and lead time against the same hour's observed mean AQI.

    Duplicate forecasts are pre-aggregated into counts to avoid skew in the join.
    """
    lead_hours = F.ceil(
        micros_between("created_at", "timestamp") / _MICROS_PER_HOUR
    ).cast("int")
    forecast_counts = (
        filter_not_null(forecasts, "created_at")
        .groupBy(
            "city",
            truncate_to_hour().alias("window_start"),
            lead_hours.alias("lead_hours"),
            "aqi",
        )
        .count()
    )
    actuals = aggregate_hourly_aqi(readings).selectExpr(
        "city_name AS city", "window_start", "avg_aqi"
    )
    return (
        forecast_counts.join(
            hint_shuffle_join(actuals), ["city", "window_start"], "left"
        )
        .selectExpr("*", "aqi - avg_aqi AS error")
        .groupBy("city", "lead_hours")
        .agg(
            F.sum("count").alias("forecasts"),
            F.expr("sum(if(error IS NULL, 0, count)) AS scored"),
            *error_metrics("error", weight=F.col("count")),
        )
    )


def validate_scorer_runs(runs: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each scorer run, or null if the run is valid."""
    exit_code = F.col("exit_code")
    output = F.coalesce("printed", F.lit(""))
    reason = (
        F.when(exit_code.isNull(), "timed_out")
        .when(exit_code != 0, "failed")
        .when(output == "", "no_output")
        .when(F.size(F.split(output, ",")) != HORIZON, "wrong_count")
        .when(~output.rlike(_SCORER_OUTPUT_PATTERN), "bad_number")
    )
    return runs.withColumn("reason", reason)


def parse_scorer_forecasts(validated_runs: DataFrame) -> DataFrame:
    """Parse six timestamped forecasts per valid run, using exact half-away-from-zero rounding."""
    exploded_df = validated_runs.where("reason IS NULL").selectExpr(
        "*", "posexplode(split(printed, ',')) AS (place, piece)"
    )
    predicted_aqi = F.regexp_extract("piece", _ONE_DECIMAL_PATTERN, 0).cast(
        "decimal(11, 1)"
    )
    step = F.expr("place + 1")
    return exploded_df.select(
        "run_id",
        step.alias("step"),
        F.expr("city_name AS city"),
        add_hours("base_time", step).alias("timestamp"),
        F.round(predicted_aqi).cast("int").alias("aqi"),
    )
