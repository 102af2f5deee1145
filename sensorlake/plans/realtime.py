"""Query plans for the speed layer's streams and the views over their output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.jobs.exports import export_realtime_features
from sensorlake.jobs.lookups import city_panel
from sensorlake.jobs.retention import expire_readings
from sensorlake.operators import hourly
from sensorlake.operators.dashboards import recent_logged_readings
from sensorlake.operators.messages import (
    parse_flat_readings,
    parse_keyed_readings,
    deduplicate_readings,
    filter_by_topic,
)
from sensorlake.operators.shaping import collect_time_literal
from sensorlake.operators.status import with_speed_layer_counts
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import (
    FLAT_LAKE_CTE,
    HOURLY_COLUMNS_SQL,
    MESSAGES_CTE,
    aqi_band_sql,
)
from sensorlake.schemas import HOUR_KEY
from sensorlake.session import new_scratch_path
from sensorlake.sources import stores
from sensorlake.sources.datasets import read_dataset
from sensorlake.streaming import monitors, speed
from sensorlake.streaming.runs import StreamCheckpoint, await_stream, run_streams

DASHBOARD_CITIES = ("Marrowgate", "Tessary Quay", "Ülvenbrück")


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the realtime topic into the latest readings table and return its rows."""
    root = new_scratch_path(spark, "latest")
    tables = speed.speed_tables(spark, root)
    checkpoint = StreamCheckpoint(spark, f"{root}/progress")
    messages = inputs.stream_realtime_messages(spark, data_dir)
    await_stream(
        speed.start_latest_readings(
            messages, tables.latest_readings, tables.quarantine, checkpoint
        )
    )
    return tables.latest_readings.read()


STREAM_LATEST_READINGS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name, "timestamp", station_name, aqi, pm25, pm10, temperature, humidity FROM latest"""


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the realtime topic into the hourly table as a single backlog and return its rows."""
    root = new_scratch_path(spark, "hourly")
    table = stores.hourly_metrics_table(spark, f"{root}/hours")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress")
    await_stream(
        speed.start_hourly_metrics(
            inputs.stream_realtime_messages(spark, data_dir), table, checkpoint
        )
    )
    return table.read()


STREAM_HOURLY_METRICS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {HOURLY_COLUMNS_SQL} FROM realtime GROUP BY city_name, window_start"""


def speed_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both realtime streams concurrently and count their output for each configured city."""
    root = new_scratch_path(spark, "speed")
    tables = speed.speed_tables(spark, root)
    messages = inputs.stream_realtime_messages(spark, data_dir)
    run_streams(*speed.build_speed_layer_streams(messages, tables, f"{root}/progress"))
    cities = read_dataset(spark, data_dir, "cities").select("city_name")
    return with_speed_layer_counts(
        cities, tables.latest_readings.read(), tables.hourly_metrics.read()
    )


SPEED_LAYER_RUN_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name,
    (SELECT count(*) FROM latest WHERE city_name = c.city_name) AS latest_count,
    (SELECT count(DISTINCT window_start) FROM realtime WHERE city_name = c.city_name)
        AS window_count,
    (SELECT count(*) FROM realtime WHERE city_name = c.city_name) AS message_count,
    (SELECT max("timestamp") FROM latest WHERE city_name = c.city_name) AS newest_reading
FROM cities AS c"""


def speed_city_lookup(
    spark: SparkSession, data_dir: str, city: str = DASHBOARD_CITIES[0]
) -> DataFrame:
    """Run both realtime streams and return one city's latest rows from their output tables."""
    root = new_scratch_path(spark, "lookup")
    tables = speed.speed_tables(spark, root)
    messages = inputs.stream_realtime_messages(spark, data_dir)
    run_streams(*speed.build_speed_layer_streams(messages, tables, f"{root}/progress"))
    return city_panel(tables.latest_readings, tables.hourly_metrics, city)


SPEED_CITY_LOOKUP_SQL = f"""
WITH {MESSAGES_CTE}
(SELECT 'latest_readings' AS source,
    row_number() OVER (ORDER BY "timestamp" DESC, station_name)::INTEGER AS "position",
    "timestamp", station_name, aqi, pm25
FROM latest WHERE city_name = '{DASHBOARD_CITIES[0]}' ORDER BY "position" LIMIT 20)
UNION ALL BY NAME
(SELECT 'hourly_metrics' AS source,
    row_number() OVER (ORDER BY window_start DESC)::INTEGER AS "position",
    window_start AS "timestamp", avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) AS record_count
FROM realtime WHERE city_name = '{DASHBOARD_CITIES[0]}'
GROUP BY window_start ORDER BY "position" LIMIT 5)"""


def stream_late_data_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the realtime topic in hourly micro-batches and return the hourly metrics.

    Late messages are dropped once the watermark has passed their window.
    """
    root = new_scratch_path(spark, "late")
    table = stores.hourly_metrics_table(spark, f"{root}/hours")
    messages = filter_by_topic(read_dataset(spark, data_dir, "message_log"))
    speed.replay_by_arrival_hour(messages, table, f"{root}/replay")
    return table.read().select(
        *HOUR_KEY, "avg_aqi", "max_aqi", "min_aqi", "record_count"
    )


STREAM_LATE_DATA_METRICS_SQL = f"""
WITH {MESSAGES_CTE},
batches AS (
    SELECT date_trunc('hour', logged_at) AS batch,
        max(max("timestamp")) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS watermark
    FROM realtime GROUP BY batch
)
SELECT city_name, window_start, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    count(*) AS record_count
FROM realtime JOIN batches ON batch = date_trunc('hour', logged_at)
WHERE watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark
GROUP BY city_name, window_start"""


def stream_checkpoint_reset(
    spark: SparkSession, data_dir: str, minutes: int = 90
) -> DataFrame:
    """Reset the checkpoint ``minutes`` into the log and return hourly metrics with run numbers."""
    root = new_scratch_path(spark, "reset")
    table = stores.hourly_metrics_table(spark, f"{root}/hours")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress")
    first_arrival = collect_time_literal(
        read_dataset(spark, data_dir, "message_log"), F.min("logged_at")
    )
    before_reset = F.col("logged_at") < F.timestamp_add(
        "minute", F.lit(minutes), first_arrival
    )
    messages = inputs.stream_realtime_messages(spark, data_dir)
    await_stream(
        speed.start_hourly_metrics(messages.where(before_reset), table, checkpoint)
    )
    checkpoint.reset()
    await_stream(
        speed.start_hourly_metrics(messages.where(~before_reset), table, checkpoint)
    )
    hourly_metrics = table.read(bookkeeping=True)
    return hourly_metrics.select(
        *HOUR_KEY, "run_no", "avg_aqi", "max_aqi", "record_count"
    )


STREAM_CHECKPOINT_RESET_SQL = f"""
WITH {MESSAGES_CTE},
runs AS (
    SELECT *, if(logged_at < (SELECT min(logged_at) + INTERVAL 90 MINUTE FROM message_log), 1, 2)
        AS run_no
    FROM realtime
)
SELECT city_name, window_start, run_no, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
    count(*) AS record_count
FROM runs GROUP BY city_name, window_start, run_no
QUALIFY run_no = max(run_no) OVER (PARTITION BY city_name, window_start)"""


def stream_city_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gauge stream and return each city's current AQI, colour band and worst station."""
    root = new_scratch_path(spark, "gauge")
    gauges = stores.gauge_table(spark, f"{root}/gauges")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress")
    await_stream(
        monitors.start_city_gauge(
            inputs.stream_realtime_messages(spark, data_dir), gauges, checkpoint
        )
    )
    return gauges.read()


STREAM_CITY_GAUGE_SQL = f"""
WITH {MESSAGES_CTE},
newest AS (
    SELECT * FROM latest QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY city_name)
)
SELECT city_name, "timestamp" AS polled_at, count(*) AS stations, avg(aqi) AS avg_aqi,
    first(station_name ORDER BY aqi DESC, station_name) FILTER (WHERE aqi IS NOT NULL)
        AS worst_station,
    {aqi_band_sql("avg(aqi)")} AS band
FROM newest GROUP BY city_name, polled_at"""


def stream_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for every change in a station's AQI colour band."""
    root = new_scratch_path(spark, "bands")
    events = stores.band_change_table(spark, f"{root}/events")
    checkpoint = StreamCheckpoint(spark, f"{root}/progress")
    await_stream(
        monitors.start_band_changes(
            inputs.stream_realtime_messages(spark, data_dir), events, checkpoint
        )
    )
    return events.read()


STREAM_BAND_CHANGES_SQL = f"""
WITH {MESSAGES_CTE},
polls AS (
    SELECT idx, "timestamp", aqi, {aqi_band_sql("aqi")} AS band FROM messages
    WHERE topic = 'air-quality-realtime'
        AND "timestamp" IS NOT NULL AND idx IS NOT NULL AND aqi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY idx, "timestamp"
        ORDER BY logged_at DESC, log_partition DESC, log_offset DESC) = 1
)
SELECT idx, "timestamp" AS changed_at,
    lag(band) OVER (PARTITION BY idx ORDER BY "timestamp") AS from_band, band AS to_band, aqi
FROM polls QUALIFY from_band != to_band"""


def speed_table_expiry(
    spark: SparkSession, data_dir: str, hours_to_live: int = 24
) -> DataFrame:
    """Apply a TTL to the readings table as of the last arrival time and return counts per city."""
    table = stores.latest_readings_table(spark, new_scratch_path(spark, "expiry"))
    table.upsert(parse_keyed_readings(inputs.read_realtime_messages(spark, data_dir)))
    as_of = collect_time_literal(
        read_dataset(spark, data_dir, "message_log"), F.max("logged_at")
    )
    return expire_readings(table, as_of, hours_to_live)


SPEED_TABLE_EXPIRY_SQL = f"""
WITH {MESSAGES_CTE},
aged AS (
    SELECT *, logged_at + INTERVAL 24 HOUR > (SELECT max(logged_at) FROM message_log) AS lives
    FROM latest
)
SELECT city_name, count(*) FILTER (WHERE lives) AS live,
    count(*) FILTER (WHERE NOT lives) AS expired,
    min("timestamp") FILTER (WHERE lives) AS oldest_live
FROM aged GROUP BY city_name"""


def speed_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each city's last 24 hours of realtime readings as CSV and return the exported rows."""
    root = new_scratch_path(spark, "features")
    readings = deduplicate_readings(
        parse_keyed_readings(inputs.read_realtime_messages(spark, data_dir))
    )
    return export_realtime_features(readings, f"{root}/csv", f"{root}/skipped")


SPEED_FEATURE_EXPORT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name,
    row_number() OVER (PARTITION BY city_name ORDER BY "timestamp", station_name) AS position,
    "timestamp", station_name, aqi, pm25, pm10, temperature, humidity
FROM latest WHERE "timestamp" >= (SELECT max("timestamp") - INTERVAL 24 HOUR FROM latest)
QUALIFY count(*) OVER (PARTITION BY city_name) >= 6"""


def recent_readings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest realtime readings for each city."""
    readings = parse_keyed_readings(
        inputs.read_realtime_messages(spark, data_dir), measures=["pm25"]
    )
    return recent_logged_readings(readings)


RECENT_READINGS_PER_CITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name,
    row_number() OVER (PARTITION BY city_name ORDER BY "timestamp" DESC, station_name)::INTEGER
        AS position,
    "timestamp", station_name, aqi, pm25
FROM latest QUALIFY position <= 20"""


def recent_windows_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest hourly windows for each city."""
    return hourly.recent_windows(_compute_realtime_hourly_aqi(spark, data_dir))


RECENT_WINDOWS_PER_CITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name,
    row_number() OVER (PARTITION BY city_name ORDER BY window_start DESC)::INTEGER AS position,
    window_start, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) AS record_count
FROM realtime GROUP BY city_name, window_start QUALIFY position <= 5"""


def hourly_trend_for_cities(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = DASHBOARD_CITIES
) -> DataFrame:
    """Return the realtime dashboard's hourly AQI trend for the given cities."""
    return hourly.get_city_trends(_compute_realtime_hourly_aqi(spark, data_dir), cities)


HOURLY_TREND_FOR_CITIES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name, window_start, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM realtime WHERE city_name IN {DASHBOARD_CITIES} GROUP BY city_name, window_start"""


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly metrics into one summary row per city."""
    return hourly.compare_cities(_compute_realtime_hourly_aqi(spark, data_dir))


CITY_COMPARISON_SQL = f"""
WITH {MESSAGES_CTE},
rated AS (SELECT *, avg(aqi) OVER (PARTITION BY city_name, window_start) AS hour_aqi FROM realtime)
SELECT city_name, count(DISTINCT window_start) AS windows, count(*) AS records,
    max(aqi) AS max_aqi, min(aqi) AS min_aqi, avg(aqi) AS avg_aqi,
    first(window_start ORDER BY hour_aqi DESC, window_start) FILTER (WHERE hour_aqi IS NOT NULL)
        AS worst_hour
FROM rated GROUP BY city_name"""


def lambda_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lake history and subsequent realtime windows into one hourly AQI series per city."""
    return hourly.merge_layers(
        inputs.read_lake_readings(spark, data_dir),
        _compute_realtime_hourly_aqi(spark, data_dir),
    )


LAMBDA_HOURLY_MERGE_SQL = f"""
WITH {MESSAGES_CTE}, {FLAT_LAKE_CTE},
history AS (
    SELECT city_name, date_trunc('hour', "timestamp") AS window_start, aqi FROM flat_lake
    WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL
),
layers AS (
    SELECT *, 'batch' AS layer FROM history
    WHERE window_start < (SELECT max(window_start) FROM history)
    UNION ALL
    SELECT city_name, window_start, aqi, 'speed' FROM realtime
    WHERE coalesce(window_start >= (SELECT max(window_start) FROM history), true)
)
SELECT city_name, window_start, layer, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
    count(*) AS record_count
FROM layers GROUP BY city_name, window_start, layer"""


def _compute_realtime_hourly_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly AQI metrics from the realtime topic without parsing other measures."""
    readings = parse_flat_readings(
        inputs.read_realtime_messages(spark, data_dir), measures=()
    )
    return hourly.hourly_metrics(readings, measures=())
