"""Live views of the realtime topic: city gauges, AQI band changes and refreshed forecasts.

Each stream keeps its state in a keyed table and upserts only the keys that a batch changes.
Per-key streaming state would send all of a city's messages to one task, whereas these merges
reduce them before the shuffle. The merges are idempotent, so batches are safe to replay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.forecasting.model import Forecaster
from sensorlake.forecasting.windows import full_windows, last_readings
from sensorlake.functions.bands import aqi_band
from sensorlake.functions.times import truncate_to_hour, add_hours
from sensorlake.operators.dashboards import city_gauges
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.operators.messages import (
    parse_flat_readings,
    parse_keyed_readings,
    deduplicate_readings,
)
from sensorlake.operators.neighbours import filter_with_previous
from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.operators.shaping import filter_not_null
from sensorlake.reporting import LOG
from sensorlake.schemas import ARRIVAL_ORDER, INT, MEASURES, struct_of
from sensorlake.session import cached, materialize
from sensorlake.sources.tables import KeyedStore, KeyedTable
from sensorlake.streaming.runs import StreamCheckpoint, foreach_batch, start

_RECENCY_ORDER = ("timestamp", *ARRIVAL_ORDER)


def start_city_gauge(
    messages: DataFrame,
    gauges: KeyedStore,
    checkpoint: StreamCheckpoint,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each city's mean AQI, band and worst station as of its latest poll."""
    readings = parse_keyed_readings(messages, measures=())
    state_table = _open_state_table(
        checkpoint, readings.schema, ["city_name", "station_name"], _RECENCY_ORDER
    )

    def update_gauges(batch_df: DataFrame) -> None:
        with cached(batch_df):
            state_table.upsert(batch_df)
            state_df = materialize(
                _filter_to_batch_cities(batch_df, state_table.read())
            )
            latest_polls = state_df.groupBy("city_name").agg(
                F.max("timestamp").alias("timestamp")
            )
            latest_readings = state_df.join(
                broadcast_if_small(latest_polls), latest_polls.columns, "left_semi"
            )
            gauges.upsert(city_gauges(latest_readings))

    return start(foreach_batch(readings, update_gauges), checkpoint, interval)


def start_band_changes(
    messages: DataFrame,
    events: KeyedStore,
    checkpoint: StreamCheckpoint,
    interval: str | None = None,
) -> StreamingQuery:
    """Record an event whenever a station's AQI band has changed since its previous poll.

    Within a batch, readings are processed in poll order. Events are never retracted, so a reading
    is dropped if an earlier batch contained the same or a later poll for its station. Readings that
    arrive after a later poll are counted and logged as a warning.
    """
    poll_key = ["idx", "timestamp"]
    readings = filter_not_null(
        parse_flat_readings(messages, measures=()), *poll_key, "aqi"
    ).select(*poll_key, "aqi", aqi_band().alias("band"), *ARRIVAL_ORDER)
    state_table = _open_state_table(
        checkpoint, readings.schema, ["idx"], _RECENCY_ORDER
    )

    def record_band_changes(batch_df: DataFrame) -> None:
        state_df = state_table.read()
        high_watermarks = broadcast_if_small(
            state_df.selectExpr("idx", "timestamp AS seen_until")
        )
        with cached(batch_df):
            joined_df = batch_df.join(high_watermarks, "idx", "left")
            new_readings = joined_df.where(
                "seen_until IS NULL OR timestamp > seen_until"
            )
            if late_count := joined_df.where("timestamp < seen_until").count():
                LOG.warning(
                    "%d readings came after a later poll of their station", late_count
                )
            combined_df = new_readings.drop("seen_until").unionByName(state_df)
            # Write events before state, so a failure in between replays them instead of losing them.
            events.upsert(
                _detect_band_changes(
                    get_latest_per_key(combined_df, poll_key, ARRIVAL_ORDER)
                )
            )
            state_table.upsert(new_readings)

    return start(foreach_batch(readings, record_band_changes), checkpoint, interval)


def start_forecast_refresh(
    messages: DataFrame,
    model: Forecaster,
    forecasts: KeyedStore,
    checkpoint: StreamCheckpoint,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the six-hour forecast for each city with readings in a batch."""
    readings = parse_keyed_readings(messages, MEASURES)
    state_schema = struct_of(readings.schema, position=INT, window_rows=INT)
    state_table = _open_state_table(checkpoint, state_schema, ["city_name", "position"])

    def update_forecasts(batch_df: DataFrame) -> None:
        with cached(batch_df):
            state_df = _filter_to_batch_cities(batch_df, state_table.read()).select(
                *batch_df.columns
            )
            combined_df = deduplicate_readings(batch_df.unionByName(state_df))
            updated_windows = materialize(
                last_readings(combined_df, ["timestamp", "station_name"])
            )
            state_table.upsert(updated_windows)
            predictions = model.forecast(full_windows(updated_windows))
            forecasts.upsert(
                predictions.withColumn("timestamp", add_hours("last_polled", "step"))
            )

    return start(foreach_batch(readings, update_forecasts), checkpoint, interval)


def _open_state_table(
    checkpoint: StreamCheckpoint,
    schema: StructType,
    key: Sequence[str],
    version: Sequence[str] = (),
) -> KeyedTable:
    """Open a state table in the checkpoint directory, so a checkpoint reset also resets the state."""
    path = f"{checkpoint.checkpoint}/carried"
    return KeyedTable(checkpoint.spark, path, schema, key=key, version=version)


def _filter_to_batch_cities(batch_df: DataFrame, df: DataFrame) -> DataFrame:
    batch_cities = batch_df.select("city_name").distinct()
    return df.join(broadcast_if_small(batch_cities), "city_name", "left_semi")


def _detect_band_changes(polls: DataFrame) -> DataFrame:
    return filter_with_previous(
        polls, ["idx"], truncate_to_hour(), "band != previous.band"
    ).selectExpr(
        "idx",
        "timestamp AS changed_at",
        "previous.band AS from_band",
        "band AS to_band",
        "aqi",
    )
