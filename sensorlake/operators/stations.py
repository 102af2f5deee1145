"""Station reports from the serving table: duplicates, freshness, gaps, outliers and history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.times import micros_between, parse_time
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.operators.neighbours import block_boundary_window, filter_with_previous
from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.operators.series import order_and_fill_series
from sensorlake.operators.shaping import compute_once, filter_not_null
from sensorlake.session import materialize

_CYCLES_PER_BLOCK = 10_000
_TRACKED_COLUMNS = ("station_name", "latitude", "longitude")


def distinct_measurements(readings: DataFrame) -> DataFrame:
    """Deduplicate to one row per station and measurement time, keeping the latest values."""
    poll_stats = (
        _get_measured_readings(readings)
        .groupBy("idx", "measured_at", "timestamp")
        .agg(
            F.count("*").alias("copies"),
            F.max_by("aqi", "row_id").alias("aqi"),
            F.max_by("pm25", "row_id").alias("pm25"),
            F.min("aqi").alias("lowest"),
            F.max("aqi").alias("highest"),
        )
    )
    return poll_stats.groupBy("idx", "measured_at").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("polls"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max_by("aqi", "timestamp").alias("aqi"),
        F.max_by("pm25", "timestamp").alias("pm25"),
        F.expr("coalesce(min(lowest) < max(highest), false) AS revised"),
    )


def freshness(readings: DataFrame) -> DataFrame:
    """Compute each station's measurement age at poll time and the time since its last measurement."""
    age_micros = micros_between("measured_at", "timestamp")
    station_stats = materialize(
        _get_measured_readings(readings)
        .groupBy("idx")
        .agg(
            F.count("*").alias("readings"),
            (F.avg(age_micros) / 1e6).alias("avg_age_seconds"),
            (F.max(age_micros) / 1e6).alias("max_age_seconds"),
            F.max("timestamp").alias("last_polled"),
            F.max("measured_at").alias("last_measured"),
        )
    )
    last_poll = station_stats.agg(F.max("last_polled")).scalar()
    return station_stats.withColumn(
        "silent_seconds", micros_between("last_measured", last_poll) / 1e6
    )


def polling_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps where a station missed its city's poll cycles between two consecutive readings."""
    cycle_key = ["city_name", "timestamp"]
    valid_readings = filter_not_null(readings, *cycle_key)
    cycles = order_and_fill_series(
        materialize(valid_readings.select(*cycle_key).distinct())
    )
    cycle_numbers = materialize(cycles.selectExpr(*cycle_key, "position AS cycle_no"))
    station_cycles = (
        filter_not_null(valid_readings, "idx").select(*cycle_key, "idx").distinct()
    )
    gaps = filter_with_previous(
        station_cycles.join(broadcast_if_small(cycle_numbers), cycle_key),
        key=["idx", "city_name"],
        block=F.floor(F.col("cycle_no") / _CYCLES_PER_BLOCK),
        condition="cycle_no > previous.cycle_no + 1",
    )
    return gaps.selectExpr(
        "city_name",
        "idx",
        "previous.timestamp AS last_seen",
        "timestamp AS next_seen",
        "cycle_no - previous.cycle_no - 1 AS missed_cycles",
    )


def outliers(
    readings: DataFrame, deviations: float = 5, smallest_poll: int = 3
) -> DataFrame:
    """Find readings over ``deviations`` median absolute deviations from their poll's median aqi.

    Exact medians are computed from each poll's histogram, whose size is bounded by the aqi scale.
    The MAD is floored at 1 so that tiny differences aren't flagged when most stations agree.
    """
    key_cols = ["city_name", "timestamp", "aqi"]
    valid_readings = filter_not_null(readings, *key_cols)
    poll_window = Window.partitionBy("timestamp", "city_name")
    frequency = F.col("count")
    abs_deviation = F.abs(F.col("aqi") - F.col("median_aqi"))
    poll_stat_cols = {
        "poll_rows": F.sum(frequency).over(poll_window),
        "median_aqi": F.percentile("aqi", 0.5, frequency).over(poll_window),
    }
    outlier_values = materialize(
        valid_readings.groupBy(*key_cols)
        .count()
        .withColumns(poll_stat_cols)
        .where(F.col("poll_rows") >= smallest_poll)
        .withColumn(
            "mad", F.percentile(abs_deviation, 0.5, frequency).over(poll_window)
        )
        .where(abs_deviation > F.greatest("mad", F.lit(1)) * deviations)
        .select(*key_cols, "median_aqi", "mad")
    )
    return valid_readings.join(broadcast_if_small(outlier_values), key_cols).select(
        "row_id", "city_name", "timestamp", "idx", "aqi", "median_aqi", "mad"
    )


def history(readings: DataFrame) -> DataFrame:
    """Build an SCD type 2 station dimension that tracks changes to name and coordinates.

    Periods are computed per day. Only a day's first and last periods can extend into another day,
    so only those are windowed per station; the rest are numbered relative to the day's first.
    """
    period_no = F.col("period_no")
    day_window = Window.partitionBy("idx", "day").orderBy("valid_from")
    is_boundary = (period_no == 1) | F.col("valid_to").isNull()
    boundary_window = block_boundary_window(["idx"], "day", is_boundary).orderBy(
        "valid_from"
    )
    # A day's last period carries the increment for every version that began after its first period.
    version_increment = F.when(period_no > 1, period_no - 1).otherwise(
        _has_changed(boundary_window).cast("int")
    )
    next_valid_from = F.coalesce("valid_to", F.lead("valid_from").over(boundary_window))
    return (
        _build_daily_periods(readings)
        .withColumns({"new_versions": version_increment, "next_from": next_valid_from})
        .withColumn(
            "edge_version", F.sum("new_versions").over(boundary_window).cast("int")
        )
        .withColumn(
            "version_no", F.first("edge_version").over(day_window) + period_no - 1
        )
        .groupBy("idx", "version_no", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_from", "valid_from").alias("valid_to"),
            F.sum("polls").alias("polls"),
        )
    )


def _build_daily_periods(readings: DataFrame) -> DataFrame:
    """Build periods per station and day, numbered by ``period_no``; the last has a null ``valid_to``."""
    poll_key = ["idx", "timestamp"]
    valid_readings = filter_not_null(readings, *poll_key, *_TRACKED_COLUMNS).select(
        *poll_key, "row_id", *_TRACKED_COLUMNS
    )
    full_day_window = Window.partitionBy("idx", "day")
    day_window = full_day_window.orderBy("timestamp")
    window_cols = {
        "poll_no": F.row_number().over(day_window),
        "day_polls": F.count("*").over(full_day_window),
        "begins_period": _has_changed(day_window),
    }
    next_poll_no = F.coalesce(
        F.lead("poll_no").over(day_window), F.col("day_polls") + 1
    )
    return (
        get_latest_per_key(valid_readings, poll_key, ["row_id"])
        .withColumn("day", F.to_date("timestamp"))
        .withColumns(window_cols)
        .where("begins_period")
        .select(
            "idx",
            "day",
            *_TRACKED_COLUMNS,
            F.row_number().over(day_window).alias("period_no"),
            F.col("timestamp").alias("valid_from"),
            F.lead("timestamp").over(day_window).alias("valid_to"),
            (next_poll_no - F.col("poll_no")).alias("polls"),
        )
    )


def _has_changed(window: WindowSpec) -> Column:
    """Return true if the name or coordinates differ from the previous row, or for the first row."""
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    return ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))


def _get_measured_readings(readings: DataFrame) -> DataFrame:
    parsed = compute_once(readings, "measured_at", parse_time("measurement_time_iso"))
    return filter_not_null(parsed, "idx", "timestamp", "measured_at")
