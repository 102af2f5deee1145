"""Commands that train forecasting models and publish forecasts."""

from datetime import UTC, datetime
from typing import Annotated

from pyspark.sql import SparkSession

from sensorlake.cli import options
from sensorlake.forecasting.features import to_hourly_readings
from sensorlake.forecasting.model import FAMILIES, Forecaster
from sensorlake.forecasting.training import load_or_train, train_forecaster
from sensorlake.functions.times import timestamp_literal
from sensorlake.jobs import forecasts as jobs
from sensorlake.operators.flatten import filter_by_poll_date, flatten_to_serving_rows
from sensorlake.operators.messages import (
    parse_keyed_readings,
    deduplicate_readings,
    filter_by_topic,
)
from sensorlake.reporting import write_report
from sensorlake.schemas import DATASETS, HORIZON, MEASURES, REALTIME_TOPIC
from sensorlake.sources import stores
from sensorlake.sources.addresses import (
    open_keyed_table,
    open_log,
    open_table,
    read_serving,
)
from sensorlake.sources.csv import read_serving_csv, read_window_files
from sensorlake.sources.datasets import read_parquet
from sensorlake.sources.lake import read_lake
from sensorlake.streaming.monitors import start_forecast_refresh
from sensorlake.streaming.runs import REALTIME_INTERVAL, StreamCheckpoint, await_stream

TrainFrom = Annotated[
    str | None, "serving table to train on first if no model is saved"
]
NumShards = Annotated[
    int, "into how many parts, trained side by side, the LSTM's data is dealt"
]


def train(
    spark: SparkSession,
    serving: options.ServingUri,
    model: options.ModelPath,
    csv: Annotated[bool, "the serving table is a CSV export"] = False,
    single_lines: Annotated[
        bool, "no CSV row spans lines, so large files can be split"
    ] = False,
    family: Annotated[str, " or ".join(FAMILIES)] = "ridge",
    shards: NumShards = 8,
    hourly: Annotated[
        bool, "resample to clock hours first, so that a step is an hour"
    ] = False,
    per_city_holdout: Annotated[
        bool, "validate on the end of every city's series"
    ] = False,
) -> None:
    """Train and save a model that forecasts six AQI values from a city's latest 24 readings."""
    if csv:
        readings_df = read_serving_csv(spark, serving, single_lines)
    else:
        readings_df = read_serving(spark, serving)
    if hourly:
        readings_df = to_hourly_readings(readings_df)
    shard_kwargs = {"shards": shards} if family == "lstm" else {}
    train_forecaster(readings_df, model, family, per_city_holdout, **shard_kwargs)


def forecast_cities(
    spark: SparkSession,
    lake: options.LakePath,
    model: options.ModelPath,
    forecasts: options.ForecastsUri,
    skipped: options.QuarantinePath,
    base_time: Annotated[
        datetime | None, "UTC time to forecast from, if not the newest"
    ] = None,
    since: options.Since = None,
    train_from: TrainFrom = None,
) -> None:
    """Generate and append a six-hour forecast for each city from its latest readings."""
    jobs.publish_city_forecasts(
        flatten_to_serving_rows(filter_by_poll_date(read_lake(spark, lake), since)),
        _get_forecaster(spark, model, train_from),
        open_table(spark, forecasts, stores.forecast_table),
        skipped,
        base_time,
    )


def forecast_realtime(
    spark: SparkSession,
    log: options.LogUri,
    cities: Annotated[str, "Parquet files with the configured cities"],
    serving: options.ServingUri,
    model: options.ModelPath,
    forecasts: options.ForecastsUri,
    skipped: options.QuarantinePath,
    base_time: Annotated[
        datetime | None, "UTC time to forecast from, if not now"
    ] = None,
    topic: options.Topic = REALTIME_TOPIC,
    shards: NumShards = 8,
) -> None:
    """Forecast the configured cities with the LSTM, training it on a CSV export if none is saved."""
    jobs.publish_realtime_forecasts(
        deduplicate_readings(
            parse_keyed_readings(
                filter_by_topic(open_log(spark, log).read(), topic), MEASURES
            )
        ),
        read_parquet(spark, cities, DATASETS["cities"]),
        jobs.recurrent_model(read_serving(spark, serving), model, shards=shards),
        open_table(spark, forecasts, stores.forecast_table),
        skipped,
        timestamp_literal(base_time or datetime.now(UTC)),
    )


def forecast_files(
    spark: SparkSession,
    files: Annotated[str, "a CSV window, or a folder of them"],
    model: options.ModelPath,
    output: options.OutputDir,
    invalid: options.QuarantinePath,
    train_from: TrainFrom = None,
) -> None:
    """Forecast six AQI values for each valid CSV input window."""
    windows_df = read_window_files(spark, files)
    forecasts_df = jobs.forecast_window_files(
        windows_df, _get_forecaster(spark, model, train_from), invalid
    )
    saved_df = stores.save_side_output(forecasts_df, output)
    write_report(
        "forecasts of the first file",
        saved_df.orderBy("file_id", "step").limit(HORIZON),
    )


def refresh_forecasts(
    spark: SparkSession,
    log: options.LogUri,
    model: options.ModelPath,
    table: options.TargetUri,
    progress: options.CheckpointDir,
    topic: options.Topic = REALTIME_TOPIC,
    train_from: TrainFrom = None,
    from_start: options.FromEarliest = False,
    interval: options.TriggerInterval = REALTIME_INTERVAL,
    once: options.RunOnce = False,
) -> None:
    """Refresh each city's six-hour forecast as realtime readings arrive."""
    query = start_forecast_refresh(
        open_log(spark, log, from_start).stream(topic),
        _get_forecaster(spark, model, train_from),
        open_keyed_table(spark, table, stores.live_forecast_table),
        StreamCheckpoint(spark, progress),
        None if once else interval,
    )
    await_stream(query)


def append_scores(
    spark: SparkSession,
    runs: Annotated[
        str, "Parquet files with an outside scorer's runs and what they printed"
    ],
    forecasts: options.ForecastsUri,
    rejected: options.QuarantinePath,
) -> None:
    """Append forecasts parsed from an external scorer's output."""
    table = open_table(spark, forecasts, stores.forecast_table)
    jobs.append_scorer_output(
        read_parquet(spark, runs, DATASETS["scorer_runs"]), table, rejected
    )


def _get_forecaster(
    spark: SparkSession, path: str, train_from: str | None
) -> Forecaster:
    if train_from is None:
        return Forecaster.load(spark, path)
    return load_or_train(read_serving(spark, train_from), path)


COMMANDS = (
    train,
    forecast_cities,
    forecast_realtime,
    forecast_files,
    refresh_forecasts,
    append_scores,
)
