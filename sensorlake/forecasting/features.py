"""Select, impute and resample the eleven features in each city's time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import truncate_to_hour, epoch_hour, add_hours
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.operators.series import fill_short_series, order_and_fill_series
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import FEATURES, HORIZON, SERVING, WINDOW
from sensorlake.session import materialize


def build_feature_vector() -> Column:
    """Return a reading's model input features as an array of doubles."""
    return F.array(*FEATURES).cast("array<double>")


def require_features(readings_df: DataFrame) -> None:
    required_cols = ("city_name", "timestamp", *FEATURES)
    missing_cols = [name for name in required_cols if name not in readings_df.columns]
    if missing_cols:
        raise ValueError(f"the readings lack the columns {', '.join(missing_cols)}")


def with_row_id(readings_df: DataFrame) -> DataFrame:
    """Add a content-based ``row_id``, if missing, to break ties between readings of the same poll.

    The ID sorts by ``idx`` and then by a hash of the row's values, so it is independent of the file
    layout and the same for a table and its CSV export. Duplicate rows share an ID, which is harmless.
    """
    if "row_id" in readings_df.columns:
        return readings_df
    hash_inputs = [
        (
            f"coalesce(double({name}), double('NaN'))"
            if name in FEATURES
            else f"concat_ws('', {name})"
        )
        for name in SERVING.names
        if name in readings_df.columns and name != "timestamp"
    ]
    station_expr = (
        "pmod(coalesce(idx, 0), 2147483648)" if "idx" in readings_df.columns else "0L"
    )
    hash_expr = f"shiftrightunsigned(xxhash64({', '.join(hash_inputs)}), 32)"
    return readings_df.withColumn(
        "row_id", F.expr(f"shiftleft({station_expr}, 32) | {hash_expr}")
    )


def prepare_feature_rows(readings_df: DataFrame) -> DataFrame:
    """Return readings with a non-null city and timestamp, with a row_id and features as doubles."""
    cast_exprs = [f"double({name}) AS {name}" for name in FEATURES]
    return select_raw_features(readings_df).selectExpr(
        "row_id", "city_name", "timestamp", *cast_exprs
    )


def select_raw_features(readings_df: DataFrame) -> DataFrame:
    """Return readings with a non-null city and timestamp, with a row_id and uncast features."""
    require_features(readings_df)
    input_cols = ("row_id", "city_name", "timestamp", "idx", *FEATURES)
    selected_df = readings_df.select(
        *[name for name in input_cols if name in readings_df.columns]
    )
    return with_row_id(filter_not_null(selected_df, "city_name", "timestamp"))


def feature_min_max() -> Column:
    """Aggregate the features into a ``[min, max]`` array of structs, with nulls replaced by 0."""
    min_exprs = [F.expr(f"coalesce(min({name}), 0D) AS {name}") for name in FEATURES]
    max_exprs = [F.expr(f"coalesce(max({name}), 0D) AS {name}") for name in FEATURES]
    return F.array(F.struct(min_exprs), F.struct(max_exprs))


def compute_city_stats(features_df: DataFrame) -> DataFrame:
    """Compute each city's row ``count`` and feature min/max (``extremes``).

    The result is materialized so that imputation, scaling and splitting share a single scan.
    """
    agg_exprs = [F.count("*").alias("count"), feature_min_max().alias("extremes")]
    return materialize(features_df.groupBy("city_name").agg(*agg_exprs))


def impute_series(
    features_df: DataFrame, city_stats_df: DataFrame | None = None
) -> DataFrame:
    """Impute missing features, adding ``position`` and ``series_rows`` for each city's series."""
    return order_and_fill_series(features_df, "row_id", FEATURES, city_stats_df)


def resample_hourly(readings_df: DataFrame) -> DataFrame:
    """Resample features to hourly means, filling gaps between each city's first and last hour."""
    return _forward_fill_hours(readings_df).drop("has_aqi")


def _forward_fill_hours(readings_df: DataFrame) -> DataFrame:
    """Compute hourly means and forward-fill missing hours, using explode to avoid a join."""
    require_features(readings_df)
    hourly_df = (
        filter_not_null(readings_df, "city_name", "timestamp")
        .groupBy("city_name", truncate_to_hour().alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            *[F.avg(name).alias(name) for name in FEATURES],
        )
        .withColumn("has_aqi", F.isnotnull("aqi"))
    )
    next_hour = F.lead("hour").over(Window.partitionBy("city_name").orderBy("hour"))
    return (
        fill_short_series(hourly_df, "hour", FEATURES)
        .withColumn("stands_until", F.coalesce(add_hours(next_hour, -1), "hour"))
        .selectExpr(
            "*",
            "explode(sequence(hour, stands_until, INTERVAL 1 HOUR)) AS window_start",
        )
        .withColumn("readings", F.expr("if(window_start = hour, readings, 0)"))
        .withColumn("has_aqi", F.expr("has_aqi AND readings > 0"))
        .select("city_name", "window_start", "readings", *FEATURES, "has_aqi")
    )


def to_hourly_readings(readings_df: DataFrame) -> DataFrame:
    """Resample to hourly rows in the readings format, so that each model step is one clock hour."""
    hourly_df = _forward_fill_hours(readings_df).withColumnRenamed(
        "window_start", "timestamp"
    )
    return materialize(hourly_df.withColumn("row_id", epoch_hour("timestamp")))


def mask_imputed_actuals(validation_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Null out the validation ``actual`` values whose AQI was imputed in ``hourly_df``."""
    city_window = Window.partitionBy("city_name").orderBy("timestamp")
    target_window = city_window.rowsBetween(WINDOW, WINDOW + HORIZON - 1)
    observed_df = hourly_df.select(
        "city_name",
        F.row_number().over(city_window).alias("seq_no"),
        F.collect_list("has_aqi").over(target_window).alias("observed"),
    )
    masked_actual = F.zip_with(
        "observed", "actual", lambda is_observed, aqi: F.when(is_observed, aqi)
    )
    joined_df = validation_df.join(
        hint_shuffle_join(observed_df), ["city_name", "seq_no"]
    )
    return joined_df.withColumn("actual", masked_actual).drop("observed")
