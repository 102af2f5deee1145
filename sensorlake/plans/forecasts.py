"""Queries for model training, forecast publishing and forecast evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.forecasting import hourly_models
from sensorlake.forecasting.features import to_hourly_readings
from sensorlake.forecasting.model import Forecaster
from sensorlake.forecasting.sequences import persistence_errors
from sensorlake.forecasting.training import load_or_train, train_forecaster
from sensorlake.functions.times import timestamp_literal
from sensorlake.jobs import forecasts
from sensorlake.operators import issued
from sensorlake.operators.flatten import flatten_to_serving_rows
from sensorlake.operators.messages import parse_keyed_readings, deduplicate_readings
from sensorlake.operators.shaping import collect_time_literal
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import HOURS_CTE, SERIES_CTE
from sensorlake.schemas import MEASURES
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import read_dataset
from sensorlake.sources.stores import forecast_table, live_forecast_table
from sensorlake.sources.tables import Table
from sensorlake.streaming.monitors import start_forecast_refresh
from sensorlake.streaming.runs import StreamCheckpoint, await_stream


def forecast_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear forecaster, and return its validation predictions."""
    readings_df = inputs.read_serving_readings(spark, data_dir)
    return train_forecaster(readings_df, new_scratch_path(spark, "model")).validation


def forecast_lstm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the LSTM forecaster, and return its validation predictions."""
    readings_df = inputs.read_serving_readings(spark, data_dir)
    return train_forecaster(
        readings_df, new_scratch_path(spark, "model"), family="lstm"
    ).validation


def hourly_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a 24-hour lookback and six-hour horizon, validating on each city's latest data."""
    hourly_df = to_hourly_readings(inputs.read_serving_readings(spark, data_dir))
    return train_forecaster(
        hourly_df, new_scratch_path(spark, "model"), per_city_holdout=True
    ).validation


def city_forecast_publish(
    spark: SparkSession,
    data_dir: str,
    base_time: datetime | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Generate a six-hour forecast per city in the lake and append it to the forecast table."""
    return forecasts.publish_city_forecasts(
        flatten_to_serving_rows(inputs.read_lake_readings(spark, data_dir)),
        _load_or_train_model(spark, data_dir, model_path),
        _copy_forecast_table(spark, data_dir),
        new_scratch_path(spark, "skipped"),
        base_time,
    )


def lstm_forecast_run(
    spark: SparkSession,
    data_dir: str,
    base_time: datetime | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Export training data, train the LSTM and forecast configured cities from realtime data."""
    scratch_dir = new_scratch_path(spark, "recurrent")
    log_df = read_dataset(spark, data_dir, "message_log")
    return forecasts.publish_realtime_forecasts(
        deduplicate_readings(
            parse_keyed_readings(
                inputs.read_realtime_messages(spark, data_dir), MEASURES
            )
        ),
        read_dataset(spark, data_dir, "cities"),
        forecasts.recurrent_model(
            inputs.read_serving_readings(spark, data_dir),
            model_path or f"{scratch_dir}/model",
        ),
        _copy_forecast_table(spark, data_dir),
        f"{scratch_dir}/skipped",
        (
            collect_time_literal(log_df, F.max("logged_at"))
            if base_time is None
            else timestamp_literal(base_time)
        ),
    )


def window_file_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Generate a six-step AQI forecast for each valid submitted CSV window file."""
    files_df = inputs.window_files(spark, data_dir)
    model = _load_or_train_model(spark, data_dir, model_path)
    return forecasts.forecast_window_files(
        files_df, model, new_scratch_path(spark, "invalid")
    )


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Refresh each city's six-hour forecast from the realtime stream and return the results."""
    scratch_dir = new_scratch_path(spark, "refresh")
    table = live_forecast_table(spark, f"{scratch_dir}/forecasts")
    messages_df = inputs.stream_realtime_messages(spark, data_dir)
    model = _load_or_train_model(spark, data_dir, model_path)
    await_stream(
        start_forecast_refresh(
            messages_df,
            model,
            table,
            StreamCheckpoint(spark, f"{scratch_dir}/progress"),
        )
    )
    return table.read()


def scorer_output_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid external scorer output to the forecast table and return the appended rows."""
    runs_df = read_dataset(spark, data_dir, "scorer_runs")
    table = _copy_forecast_table(spark, data_dir)
    return forecasts.append_scorer_output(
        runs_df, table, new_scratch_path(spark, "rejected")
    )


SCORER_OUTPUT_APPEND_SQL = r"""
WITH pieces AS (
    SELECT *, unnest(string_split(printed, ',')) AS piece, unnest(range(1, 7))::INTEGER AS step
    FROM scorer_runs
    WHERE exit_code = 0
        AND regexp_full_match(printed || ',', '([ \t\r\n]*[+-]?\d{1,9}(\.\d+)?[ \t\r\n]*,){6}')
)
SELECT run_id, step, city_name AS city, base_time + to_hours(step) AS "timestamp",
    round(piece::DECIMAL(38, 25))::INTEGER AS aqi
FROM pieces"""


def forecast_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast count and time range for each city."""
    return issued.forecasts_per_city(inputs.issued_forecasts(spark, data_dir))


FORECAST_CITY_SUMMARY_SQL = """
SELECT city, count(*) AS forecasts, min("timestamp") AS earliest, max("timestamp") AS latest,
    sum(count(*)) OVER ()::BIGINT AS total_forecasts
FROM issued_forecasts GROUP BY city"""


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 forecasts with the latest target timestamps."""
    return issued.furthest_forecasts(inputs.issued_forecasts(spark, data_dir))


LATEST_FORECASTS_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC)::INTEGER AS position,
    id, city, aqi, "timestamp"
FROM issued_forecasts QUALIFY position <= 18"""


def current_forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently issued forecast for each city and hour."""
    return issued.current_forecasts(inputs.issued_forecasts(spark, data_dir))


CURRENT_FORECAST_VIEW_SQL = """
SELECT city, date_trunc('hour', "timestamp") AS forecast_hour, id, aqi, created_at,
    count(*) OVER w AS versions, max(aqi::BIGINT) OVER w - min(aqi) OVER w AS aqi_spread
FROM issued_forecasts WINDOW w AS (PARTITION BY city, forecast_hour)
QUALIFY row_number() OVER (w ORDER BY created_at DESC NULLS LAST, id DESC) = 1"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate issued forecasts against observed AQI by city and lead time."""
    observed_df = inputs.read_serving_readings(spark, data_dir)
    return issued.accuracy_by_lead(
        inputs.issued_forecasts(spark, data_dir), observed_df
    )


FORECAST_ACCURACY_SQL = f"""
WITH {HOURS_CTE}
SELECT city, ceil((epoch_us("timestamp") - epoch_us(created_at)) / 3.6e9)::INTEGER AS lead_hours,
    count(*) AS forecasts, count(avg_aqi) AS scored, avg(abs(aqi - avg_aqi)) AS mae,
    sqrt(avg(pow(aqi - avg_aqi, 2))) AS rmse, avg(aqi - avg_aqi) AS bias
FROM issued_forecasts
LEFT JOIN hours ON city_name = city AND window_start = date_trunc('hour', "timestamp")
WHERE created_at IS NOT NULL GROUP BY ALL"""


def persistence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the persistence baseline, which repeats the last observed AQI."""
    return persistence_errors(inputs.read_serving_readings(spark, data_dir))


PERSISTENCE_BACKTEST_SQL = f"""
WITH {SERIES_CTE},
origins AS (
    SELECT *, unnest(range(1, 7))::INTEGER AS step FROM filled WHERE row_no BETWEEN 24 AND n - 7
)
SELECT o.city_name, step, count(*) AS sequences, avg(abs(o.aqi - t.aqi)) AS mae,
    sqrt(avg(pow(o.aqi - t.aqi, 2))) AS rmse, avg(o.aqi - t.aqi) AS bias
FROM origins AS o JOIN filled AS t ON t.city_name = o.city_name AND t.row_no = o.row_no + step
GROUP BY o.city_name, step"""


def city_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each city's hourly AQI and forecast six hours ahead."""
    return hourly_models.autoregression(inputs.read_serving_readings(spark, data_dir))


CITY_AUTOREGRESSION_SQL = f"""
WITH RECURSIVE {HOURS_CTE},
ahead AS (
    SELECT y.city_name, 0 AS step, max(y.window_start) AS forecast_hour,
        arg_max(y.avg_aqi, y.window_start) AS predicted_aqi,
        regr_slope(y.avg_aqi, x.avg_aqi) AS slope,
        regr_intercept(y.avg_aqi, x.avg_aqi) AS intercept, count(x.avg_aqi) AS pairs
    FROM hours AS y LEFT JOIN hours AS x
        ON x.city_name = y.city_name AND x.window_start = y.window_start - INTERVAL 1 HOUR
    GROUP BY y.city_name HAVING pairs >= 24 AND count(DISTINCT x.avg_aqi) > 1
    UNION ALL
    SELECT city_name, step + 1, forecast_hour + INTERVAL 1 HOUR, intercept + slope * predicted_aqi,
        slope, intercept, pairs
    FROM ahead WHERE step < 6
)
SELECT * FROM ahead WHERE step > 0"""


def hourly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a six-hour-ahead hourly AQI model on the final day of data."""
    return hourly_models.backtest_hourly_forecast(
        inputs.read_serving_readings(spark, data_dir)
    )


def red_hour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of red-band AQI six hours ahead for the final day of data."""
    return hourly_models.red_hour_probability(
        inputs.read_serving_readings(spark, data_dir)
    )


def _load_or_train_model(
    spark: SparkSession, data_dir: str, path: str | None
) -> Forecaster:
    """Load the model from ``path``, or train one on the serving readings if none exists."""
    return load_or_train(
        inputs.read_serving_readings(spark, data_dir),
        path or new_scratch_path(spark, "model"),
    )


def _copy_forecast_table(spark: SparkSession, data_dir: str) -> Table:
    """Copy the issued forecasts to a scratch table that jobs can append to."""
    table = forecast_table(spark, new_scratch_path(spark, "forecasts"))
    table.replace(inputs.issued_forecasts(spark, data_dir))
    return table
