"""Ingestion queries: publish responses, load the lake, and check log and layer health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import poll_time
from sensorlake.jobs.quarantine import quarantine_messages, quarantine_responses
from sensorlake.operators.feed import REQUIRED_KEYS, cycle_report
from sensorlake.operators.log_health import (
    arrival_delays,
    offset_report,
    reconcile_topics,
)
from sensorlake.operators.status import get_layer_status
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import (
    FLAT_LAKE_CTE,
    MESSAGES_CTE,
    json_integer,
    json_number,
    json_object,
)
from sensorlake.schemas import DATASETS, HISTORICAL_TOPIC, MEASURES, MESSAGE_KEY, TOPICS
from sensorlake.session import new_scratch_path
from sensorlake.sources import stores
from sensorlake.sources.datasets import (
    dataset_path,
    read_dataset,
    read_if_present,
    repartition_if_needed,
)
from sensorlake.sources.lake import append_to_lake, lake_table, read_lake
from sensorlake.sources.log import ParquetLog
from sensorlake.streaming.all_layers import run_all_layers
from sensorlake.streaming.ingest import (
    start_history_ingest,
    start_lake_replay,
    start_publishing,
    start_serving_sync,
    nullify_empty_city,
)
from sensorlake.streaming.runs import StreamCheckpoint, await_stream

_FIRST_ABSENT_KEY = " ".join(
    f"WHEN NOT json_exists(doc, '$.data.{key}') THEN '{key}'" for key in REQUIRED_KEYS
)
_RESPONSES = f"""
responses AS (
    SELECT *, CASE {_FIRST_ABSENT_KEY} END AS absent_key,
        CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status != 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN json_extract_string(doc, '$.status') IS DISTINCT FROM 'ok' THEN 'status_not_ok'
            WHEN absent_key IS NOT NULL THEN 'missing_key' END AS reason
    FROM (SELECT *, {json_object("body")} AS doc FROM feed_responses)
)"""


def collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid feed responses to both topics and return the published messages."""
    scratch_dir = new_scratch_path(spark, "publish")
    message_log = ParquetLog(spark, f"{scratch_dir}/log")
    responses_path = dataset_path(data_dir, "feed_responses")
    await_stream(
        start_publishing(
            responses_path,
            message_log,
            StreamCheckpoint(spark, f"{scratch_dir}/progress"),
        )
    )
    published_df = message_log.read_labelled().where(F.col("topic").isin(*TOPICS))
    return published_df.selectExpr(
        "log_offset AS response_id",
        "topic",
        "city_name",
        "station_name",
        "CAST(payload AS string) AS payload",
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed responses and return them with their rejection reasons."""
    quarantine = stores.response_quarantine_table(
        spark, new_scratch_path(spark, "rejects")
    )
    quarantine_responses(inputs.feed_responses(spark, data_dir), quarantine)
    return quarantine.read().drop("fetch_timestamp", "http_status", "body")


FEED_REJECTS_SQL = f"""
WITH {_RESPONSES}
SELECT response_id, city_name, station_uid, reason,
    CASE WHEN reason = 'missing_key' THEN absent_key END AS missing_key
FROM responses WHERE reason IS NOT NULL"""


def poll_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled stations, requests, accepted readings and timeouts per poll cycle and city."""
    return cycle_report(inputs.feed_responses(spark, data_dir))


POLL_CYCLE_REPORT_SQL = f"""
WITH {_RESPONSES}
SELECT try_cast(fetch_timestamp AS TIMESTAMP) AS "timestamp", city_name,
    count(DISTINCT station_uid) AS stations, count(*) AS requests,
    count(*) - count(reason) AS accepted, count(*) - count(http_status) AS timeouts
FROM responses GROUP BY ALL"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine logged messages that are malformed or lack a valid key."""
    quarantine = stores.message_quarantine_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    quarantine_messages(inputs.message_log(spark, data_dir).read(), quarantine)
    payload_size_expr = "coalesce(length(payload), 0L) AS payload_bytes"
    return quarantine.read().selectExpr(
        "topic", "log_partition", "log_offset", "reason", payload_size_expr
    )


MESSAGE_QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, log_offset,
    CASE WHEN doc IS NULL THEN 'malformed_json' WHEN "timestamp" IS NULL THEN 'bad_timestamp'
        WHEN city_name IS NULL THEN 'null_city' WHEN station_name IS NULL THEN 'null_station'
    END AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM messages WHERE reason IS NOT NULL"""


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the historical topic into a new lake and return summary columns for each row."""
    scratch_dir = new_scratch_path(spark, "history")
    messages_df = inputs.message_log(spark, data_dir).stream(HISTORICAL_TOPIC)
    checkpoint = StreamCheckpoint(spark, f"{scratch_dir}/progress")
    await_stream(
        start_history_ingest(
            messages_df, f"{scratch_dir}/lake", checkpoint, interval=None
        )
    )
    return read_lake(spark, f"{scratch_dir}/lake").selectExpr(
        "fetch_timestamp",
        "city_name",
        "idx",
        "aqi",
        "dominentpol",
        "city.name AS station_name",
        "city.geo AS geo",
        "time.v AS time_v",
        "iaqi['pm25'].v AS pm25",
        "array_size(map_keys(iaqi)) AS sensor_count",
        "array_size(attributions) AS attribution_count",
        "coalesce(map_contains_key(forecast, 'daily'), false) AS has_outlook",
    )


STREAM_HISTORY_INGEST_SQL = f"""
WITH {MESSAGES_CTE}
SELECT json_extract_string(doc, '$.fetch_timestamp') AS fetch_timestamp,
    nullif(city_name, '') AS city_name, idx, aqi,
    json_extract_string(doc, '$.dominentpol') AS dominentpol, station_name,
    CASE WHEN json_type(doc, '$.city.geo') = 'ARRAY' THEN
        [{json_number("entry", "$")} FOR entry IN json_extract(doc, '$.city.geo[*]')] END AS geo,
    {json_integer("doc", "$.time.v")} AS time_v, pm25,
    CASE WHEN json_type(doc, '$.iaqi') = 'OBJECT'
        THEN len(json_keys(doc, '$.iaqi'))::INTEGER END AS sensor_count,
    CASE WHEN json_type(doc, '$.attributions') = 'ARRAY'
        THEN json_array_length(doc, '$.attributions')::INTEGER END AS attribution_count,
    coalesce(json_exists(doc, '$.forecast.daily'), false) AS has_outlook
FROM messages WHERE topic = 'air-quality-historical'"""


def stream_lake_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the historical topic into a lake copy, skip duplicates, and return the new rows."""
    scratch_dir = new_scratch_path(spark, "replay")
    lake_path = inputs.write_scratch_lake(spark, data_dir)
    messages_df = inputs.message_log(spark, data_dir).stream(HISTORICAL_TOPIC)
    quarantine = stores.message_quarantine_table(spark, f"{scratch_dir}/quarantine")
    await_stream(
        start_lake_replay(
            messages_df,
            lake_path,
            quarantine,
            StreamCheckpoint(spark, f"{scratch_dir}/progress"),
        )
    )
    lake = lake_table(spark, lake_path)
    return lake.read_writes(lake.manifest(), after=1).select(
        "city_name",
        poll_time(),
        "idx",
        "logged_at",
        F.col("city.name").alias("station_name"),
        "aqi",
    )


STREAM_LAKE_REPLAY_DEDUP_SQL = f"""
WITH {MESSAGES_CTE}, {FLAT_LAKE_CTE}
SELECT city_name, "timestamp", idx, logged_at, station_name, aqi
FROM messages ANTI JOIN flat_lake USING (city_name, "timestamp", idx)
WHERE topic = 'air-quality-historical'
    AND json_type(doc, '$.city_name') = 'VARCHAR' AND "timestamp" IS NOT NULL AND idx IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name, "timestamp", idx ORDER BY logged_at, log_partition, log_offset) = 1"""


def stream_serving_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake to the serving table, ingest the historical topic, then sync incrementally."""
    scratch_dir = new_scratch_path(spark, "current")
    lake_path = f"{scratch_dir}/lake"
    table = stores.serving_table(spark, f"{scratch_dir}/serving")
    sync_checkpoint = StreamCheckpoint(spark, f"{scratch_dir}/syncing")
    ingest_checkpoint = StreamCheckpoint(spark, f"{scratch_dir}/ingesting")
    messages_df = inputs.message_log(spark, data_dir).stream(HISTORICAL_TOPIC)
    append_to_lake(
        nullify_empty_city(inputs.read_lake_readings(spark, data_dir)), lake_path
    )
    await_stream(start_serving_sync(lake_path, table, sync_checkpoint, interval=None))
    await_stream(
        start_history_ingest(messages_df, lake_path, ingest_checkpoint, interval=None)
    )
    await_stream(start_serving_sync(lake_path, table, sync_checkpoint, interval=None))
    return table.read()


STREAM_SERVING_SYNC_SQL = f"""
WITH {MESSAGES_CTE}, {FLAT_LAKE_CTE}
SELECT * REPLACE (nullif(city_name, '') AS city_name) FROM flat_lake
UNION ALL
SELECT doc->>'$.fetch_timestamp', nullif(city_name, ''), idx, aqi, doc->>'$.dominentpol',
    station_name, {json_number("doc", "$.city.geo[0]")}, {json_number("doc", "$.city.geo[1]")},
    doc->>'$.city.url', doc->>'$.time.s', doc->>'$.time.iso', {", ".join(MEASURES)}, "timestamp"
FROM messages WHERE topic = 'air-quality-historical'"""


def all_layers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from empty stores and summarise the output by city."""
    responses_path = dataset_path(data_dir, "feed_responses")
    return run_all_layers(spark, responses_path, new_scratch_path(spark, "layers"))


ALL_LAYERS_RUN_SQL = f"""
WITH {_RESPONSES},
accepted AS (
    SELECT city_name, try_cast(fetch_timestamp AS TIMESTAMP) AS polled,
        json_extract_string(doc, '$.data.city.name') AS station_name,
        {json_integer("doc", "$.data.aqi")} AS aqi
    FROM responses WHERE reason IS NULL
)
SELECT city_name, count(*) AS records, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
    count(DISTINCT (polled, station_name))
        FILTER (WHERE polled IS NOT NULL AND station_name IS NOT NULL) AS latest_count,
    count(DISTINCT date_trunc('hour', polled)) AS window_count
FROM accepted GROUP BY city_name"""


def topic_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, offset ranges and missing offsets per topic and log partition."""
    return offset_report(read_dataset(spark, data_dir, "message_log"))


TOPIC_OFFSET_REPORT_SQL = """
SELECT topic, log_partition, count(*) AS messages, min(log_offset) AS first_offset,
    max(log_offset) + 1 AS end_offset,
    greatest(end_offset - first_offset - messages, 0) AS missing_offsets,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    max(logged_at) AS last_logged_at
FROM message_log GROUP BY topic, log_partition"""


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose message counts differ between the historical and realtime topics."""
    return reconcile_topics(inputs.message_log(spark, data_dir).read())


TOPIC_RECONCILIATION_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city_name, "timestamp", station_name,
    count(*) FILTER (WHERE topic = 'air-quality-historical') AS historical_count,
    count(*) FILTER (WHERE topic = 'air-quality-realtime') AS realtime_count,
    CASE WHEN historical_count = 0 THEN 'missing_historical'
        WHEN realtime_count = 0 THEN 'missing_realtime' ELSE 'count_differs' END AS problem
FROM messages WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL AND station_name IS NOT NULL
GROUP BY city_name, "timestamp", station_name HAVING historical_count != realtime_count"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message latency from poll time to log arrival, by topic and hour."""
    return arrival_delays(inputs.message_log(spark, data_dir).read())


ARRIVAL_DELAY_REPORT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, date_trunc('hour', "timestamp") AS window_start, count(*) AS messages,
    avg(epoch_us(logged_at) - epoch_us("timestamp")) / 1e6 AS avg_delay_seconds,
    max(epoch_us(logged_at) - epoch_us("timestamp")) / 1e6 AS max_delay_seconds,
    count(*) FILTER (WHERE logged_at >= date_trunc('hour', "timestamp") + INTERVAL 70 MINUTE)
        AS after_closing
FROM messages WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def layer_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for each topic and store, treating missing datasets as empty."""
    messages_df, lake_df, serving_df, forecasts_df = (
        read_if_present(spark, dataset_path(data_dir, name), DATASETS[name])
        for name in (
            "message_log",
            "lake_readings",
            "serving_readings",
            "issued_forecasts",
        )
    )
    return get_layer_status(
        repartition_if_needed(messages_df, *MESSAGE_KEY),
        lake_df,
        serving_df,
        forecasts_df,
    )


LAYER_STATUS_REPORT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT item, row_count, row_count > 0 AS has_data FROM (VALUES
    ('lake', (SELECT count(*) FROM lake_readings)),
    ('serving', (SELECT count(*) FROM serving_readings)),
    ('forecasts', (SELECT count(*) FROM issued_forecasts)),
    ('air-quality-historical',
        (SELECT count(*) FROM message_log WHERE topic = 'air-quality-historical')),
    ('air-quality-realtime',
        (SELECT count(*) FROM message_log WHERE topic = 'air-quality-realtime')),
    ('latest_readings', (SELECT count(*) FROM latest)),
    ('hourly_windows', (SELECT count(DISTINCT (city_name, window_start)) FROM realtime))
) AS counts (item, row_count)"""
