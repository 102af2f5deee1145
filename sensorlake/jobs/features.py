"""Jobs that fit and save scalers and prepare scaled model input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.forecasting.features import (
    prepare_feature_rows,
    impute_series,
    compute_city_stats,
)
from sensorlake.forecasting.scaler import Scaler
from sensorlake.forecasting.splits import city_split_points, mark_training_rows
from sensorlake.forecasting.windows import last_readings, scaled_windows, short_cities
from sensorlake.schemas import FEATURES
from sensorlake.session import materialize
from sensorlake.sources.stores import save_side_output


def scale_features(readings: DataFrame, scaler_path: str) -> DataFrame:
    """Fit, save and reload the scaler, then scale all imputed rows and inverse-transform AQI."""
    spark = readings.sparkSession
    features_df = prepare_feature_rows(readings)
    city_stats_df = compute_city_stats(features_df)
    Scaler.fit(city_stats_df).save(spark, scaler_path)
    scaler = Scaler.load(spark, scaler_path)
    scaled_df = scaler.scale(impute_series(features_df, city_stats_df)).select(
        "row_id", "city_name", *FEATURES
    )
    return scaled_df.withColumn(
        "aqi_restored", F.round(scaler.restore_aqi(F.col("aqi")), 6)
    )


def fit_holdout_scaler(
    readings: DataFrame, scaler_path: str, split_points_path: str
) -> DataFrame:
    """Hold out the end of each city's series and save a scaler fitted on the training rows only.

    Return each feature's fitted range and the number of holdout values outside it.
    """
    features_df = prepare_feature_rows(readings)
    split_points_df = save_side_output(
        city_split_points(features_df), split_points_path
    )
    flagged_df = mark_training_rows(features_df, split_points_df)
    scaler = Scaler.of_stored_values(flagged_df.where("trains"))
    scaler.save(readings.sparkSession, scaler_path)
    summaries = map(_range_summary, FEATURES, scaler.minimum, scaler.maximum)
    return flagged_df.agg(F.array(*summaries).alias("ranges")).select(
        F.inline("ranges")
    )


def prepare_inference_windows(readings: DataFrame, skipped_path: str) -> DataFrame:
    """Return each city's latest 24 rows, imputed and scaled. Record cities with fewer as skipped."""
    features_df = prepare_feature_rows(readings)
    latest_df = materialize(last_readings(features_df, ["timestamp", "row_id"]))
    save_side_output(short_cities(latest_df), skipped_path)
    windows_df = scaled_windows(latest_df, Scaler.fit(compute_city_stats(features_df)))
    return windows_df.select("city_name", "position", "row_id", *FEATURES)


def _range_summary(feature: str, low: float, high: float) -> Column:
    """Build an aggregate of a feature's fitted range and its train, holdout and out-of-range counts."""
    holdout_value = F.when(~F.col("trains"), F.col(feature))
    return F.struct(
        F.lit(feature).alias("feature"),
        F.lit(low).alias("min_value"),
        F.lit(high).alias("max_value"),
        (F.count(feature) - F.count(holdout_value)).alias("train_values"),
        F.count(holdout_value).alias("held_out_values"),
        F.count_if(~holdout_value.between(low, high)).alias("outside_range"),
    )
