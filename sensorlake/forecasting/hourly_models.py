"""Models of each city's hourly mean AQI. A time step is a clock hour rather than a reading."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.bands import RED_MIN_AQI
from sensorlake.functions.times import epoch_hour, add_hours
from sensorlake.operators.hourly import aggregate_hourly_aqi
from sensorlake.operators.shaping import filter_not_null
from sensorlake.reporting import write_report
from sensorlake.schemas import HORIZON
from sensorlake.session import materialize

_MIN_PAIRS = 24
_TEST_HOURS = 24

# Bucket size, in hours, for estimating the time-of-day baseline.
_HOURS_PER_SLOT = 3

# Lookback, in hours, of each feature that measures recent deviation from the baseline.
_EXCESS_FEATURE_HOURS = {"excess_1h": 1, "excess_6h": 6, "excess_24h": 24}


def autoregression(readings: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model to each city's hourly means and forecast six hours ahead."""
    city_window = Window.partitionBy("city_name").orderBy("window_start")
    is_consecutive = F.lag("window_start").over(city_window) == add_hours(
        "window_start", -1
    )
    coefficients_df = (
        aggregate_hourly_aqi(readings)
        .withColumn(
            "previous", F.when(is_consecutive, F.lag("avg_aqi").over(city_window))
        )
        .groupBy("city_name")
        .agg(
            F.count("previous").alias("pairs"),
            (F.min("previous") < F.max("previous")).alias("varies"),
            F.regr_slope("avg_aqi", "previous").alias("slope"),
            F.regr_intercept("avg_aqi", "previous").alias("intercept"),
            F.max("window_start").alias("last_hour"),
            F.max_by("avg_aqi", "window_start").alias("last_aqi"),
        )
        .where((F.col("pairs") >= _MIN_PAIRS) & F.col("varies"))
    )
    forecast_sql = (
        "aggregate(sequence(1, step), last_aqi, (aqi, hour) -> intercept + slope * aqi)"
    )
    return coefficients_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))
    ).select(
        "city_name",
        "step",
        add_hours("last_hour", "step").alias("forecast_hour"),
        F.expr(forecast_sql).alias("predicted_aqi"),
        "slope",
        "intercept",
        "pairs",
    )


def backtest_hourly_forecast(readings: DataFrame) -> DataFrame:
    """Train a six-hour-ahead AQI model and predict from every origin hour of the final day."""
    log_estimates = [
        "usual_ahead",
        "usual",
        *[F.col("usual_ahead") + F.col(name) for name in _EXCESS_FEATURE_HOURS],
    ]
    feature_cols = [F.exp(estimate) for estimate in log_estimates]
    train_df, test_df = _train_test_split(
        readings, feature_cols, label=F.col("actual_aqi")
    )
    prediction = F.col("current_aqi")
    if not train_df.isEmpty():
        prediction = _linear_prediction_expr(
            LinearRegression(regParam=0.01).fit(train_df), feature_cols
        )
    predictions_df = test_df.select(
        "city_name",
        "origin_hour",
        "current_aqi",
        "actual_aqi",
        prediction.alias("predicted_aqi"),
    )
    write_report("mean squared error on the final day", backtest_errors(predictions_df))
    return predictions_df


def backtest_errors(predictions_df: DataFrame) -> DataFrame:
    """Return the mean squared error of the model and of the persistence baseline."""
    return predictions_df.selectExpr(
        "avg(pow(predicted_aqi - actual_aqi, 2)) AS model",
        "avg(pow(current_aqi - actual_aqi, 2)) AS persistence",
    )


def red_hour_probability(readings: DataFrame) -> DataFrame:
    """Predict the probability of red-band AQI six hours after each origin hour of the final day."""
    is_red = (F.col("actual_aqi") >= RED_MIN_AQI).alias("is_red")
    feature_cols = [
        F.col(name) for name in ("usual_ahead", "usual", *_EXCESS_FEATURE_HOURS)
    ]
    train_df, test_df = _train_test_split(readings, feature_cols, label=is_red)
    train_count, red_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < red_count < train_count:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        probability = 1 / (1 + F.exp(-_linear_prediction_expr(model, feature_cols)))
    else:
        # With fewer than two classes in the training set, fall back to Laplace smoothing.
        probability = F.lit((red_count + 1) / (train_count + 2))
    return test_df.select(
        "city_name", "origin_hour", is_red, probability.alias("probability")
    )


def _linear_prediction_expr(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: list[Column]
) -> Column:
    """Return a fitted model's linear predictor as a column expression.

    ``transform`` would send the model to the tasks along with its training summary and session,
    which can't be serialized once anything in that session has observed metrics.
    """
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, feature_cols)
    ]
    return sum(terms, F.lit(model.intercept))


def _train_test_split(
    readings: DataFrame, feature_cols: list[Column], label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set with all targets before the final day, and a final-day test set."""
    hourly_df = materialize(_build_hourly_features(readings))
    cutoff_hour = (hourly_df.agg(F.max("hour_no")).first()[0] or 0) - _TEST_HOURS
    labeled_df = filter_not_null(hourly_df, "actual_aqi")
    train_df = labeled_df.where(hourly_df.hour_no + HORIZON < cutoff_hour).select(
        array_to_vector(F.array(feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    return train_df, labeled_df.where(hourly_df.hour_no >= cutoff_hour)


def _build_hourly_features(readings: DataFrame) -> DataFrame:
    """Build each hour's target (mean AQI six hours later) and the features available by its end.

    Features are means of log AQI, which limits the effect of sensor fault values: ``usual`` is the
    city's historical baseline, ``usual_ahead`` is the baseline for the target's time of day, and
    the excess features are recent deviations from the baseline. ``daily_swing`` only uses data at
    least six hours old, so reading it from the target hour does not leak future data.
    """
    city_window = Window.partitionBy("city_name").orderBy("hour_no")
    target_window = city_window.rangeBetween(HORIZON, HORIZON)
    time_of_day_window = (
        Window.partitionBy(
            "city_name", F.floor(F.hour("window_start") / _HOURS_PER_SLOT)
        )
        .orderBy("hour_no")
        .rangeBetween(Window.unboundedPreceding, -HORIZON)
    )
    log_aqi = F.col("level")
    baseline = F.col("usual")
    seasonality = F.col("daily_swing")
    excess_cols = [
        (
            F.avg(log_aqi - seasonality).over(city_window.rangeBetween(1 - hours, 0))
            - baseline
        ).alias(name)
        for name, hours in _EXCESS_FEATURE_HOURS.items()
    ]
    return (
        aggregate_hourly_aqi(readings)
        .withColumn("hour_no", epoch_hour("window_start"))
        .withColumn("level", F.ln(F.greatest("avg_aqi", F.lit(1))))
        .withColumn("usual", F.avg(log_aqi).over(city_window))
        .withColumn(
            "daily_swing",
            F.zeroifnull(F.avg(log_aqi - baseline).over(time_of_day_window)),
        )
        .select(
            "city_name",
            "hour_no",
            F.col("window_start").alias("origin_hour"),
            F.col("avg_aqi").alias("current_aqi"),
            F.max("avg_aqi").over(target_window).alias("actual_aqi"),
            baseline,
            (baseline + F.max(seasonality).over(target_window)).alias("usual_ahead"),
            *excess_cols,
        )
    )
