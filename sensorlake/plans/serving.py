"""Query plans that load, export and apply retention to the serving stores."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.jobs import serving
from sensorlake.jobs.exports import export_csv, load_export_lines
from sensorlake.jobs.retention import (
    apply_retention,
    reclaim_storage,
    open_retained_stores,
)
from sensorlake.operators.hourly import hourly_metrics
from sensorlake.operators.messages import parse_flat_readings, parse_keyed_readings
from sensorlake.operators.shaping import collect_time_value
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import FLAT_LAKE_CTE, HOURLY_COLUMNS_SQL, MESSAGES_CTE
from sensorlake.schemas import NUMBERED_SERVING, SERVING
from sensorlake.session import new_scratch_path
from sensorlake.sources import stores
from sensorlake.sources.datasets import read_dataset, repartition_if_needed

RETENTION_PERIODS = {
    "lake": timedelta(days=7),
    "serving": timedelta(days=30),
    "latest_readings": timedelta(hours=24),
    "hourly_metrics": timedelta(hours=24),
}


def serving_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the serving table with the flattened lake and return its rows."""
    table = stores.serving_table(spark, new_scratch_path(spark, "serving"))
    serving.sync_serving_table(inputs.read_lake_readings(spark, data_dir), table)
    return table.read()


SERVING_TABLE_SYNC_SQL = f"WITH {FLAT_LAKE_CTE} SELECT * FROM flat_lake"


def document_collection_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the measurement documents with the flattened lake and read them back."""
    collection = stores.document_collection(spark, new_scratch_path(spark, "documents"))
    serving.sync_documents(inputs.read_lake_readings(spark, data_dir), collection)
    return collection.read()


DOCUMENT_COLLECTION_SYNC_SQL = f"""
WITH {FLAT_LAKE_CTE}
SELECT * EXCLUDE ("timestamp") RENAME (dominant_pollutant AS dominentpol) FROM flat_lake"""


def hourly_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly table from the lake and return its rows, including ``aqi_count``."""
    table = stores.hourly_metrics_table(spark, new_scratch_path(spark, "backfill"))
    serving.backfill_hourly_metrics(inputs.read_lake_readings(spark, data_dir), table)
    return table.read(bookkeeping=True).drop("run_no", "logged_at")


HOURLY_METRICS_BACKFILL_SQL = f"""
WITH {FLAT_LAKE_CTE}
SELECT {HOURLY_COLUMNS_SQL}, count(aqi) AS aqi_count
FROM (SELECT *, date_trunc('hour', "timestamp") AS window_start FROM flat_lake)
WHERE city_name IS NOT NULL AND window_start IS NOT NULL GROUP BY city_name, window_start"""


def serving_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving table as CSV and read the files back."""
    readings = repartition_if_needed(
        inputs.read_serving_readings(spark, data_dir), "row_id"
    )
    return export_csv(readings, new_scratch_path(spark, "export")).read()


SERVING_CSV_EXPORT_SQL = "SELECT * FROM serving_readings"


def csv_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse previous CSV exports into typed rows, quarantining malformed lines."""
    lines = repartition_if_needed(
        read_dataset(spark, data_dir, "export_lines"), "line_id"
    )
    return load_export_lines(lines, new_scratch_path(spark, "broken-lines"))


_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {column.dataType.simpleString()}) AS {column.name}"
    for position, column in enumerate(SERVING, 1)
)
CSV_EXPORT_LOAD_SQL = f"""
WITH split AS (
    SELECT line_id, [
        nullif(replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), '')
        FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM export_lines WHERE line_no != 1 AND regexp_full_match(line_text, '([^"]|"[^"]*")*')
)
SELECT line_id, {_TYPED_FIELDS} FROM split WHERE len(fields) = 22"""


def serving_retention(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: datetime | None = None
) -> DataFrame:
    """Load the serving table, apply retention, and count deleted and retained rows per city."""
    table = stores.serving_table(
        spark, new_scratch_path(spark, "retained"), NUMBERED_SERVING
    )
    table.replace(inputs.read_serving_readings(spark, data_dir))
    return apply_retention(table, days, as_of)


SERVING_RETENTION_SQL = """
WITH aged AS (
    SELECT *, coalesce("timestamp" >= max("timestamp") OVER () - INTERVAL 720 HOUR, true) AS stays
    FROM serving_readings
)
SELECT city_name, count(*) FILTER (WHERE NOT stays) AS removed,
    count(*) FILTER (WHERE stays) AS kept, count(*) FILTER (WHERE "timestamp" IS NULL) AS undated,
    min("timestamp") FILTER (WHERE stays) AS oldest_kept
FROM aged GROUP BY city_name"""


def storage_reclaim_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four stores, apply retention as of the log's last arrival time, and reclaim storage."""
    root = new_scratch_path(spark, "reclaim")
    messages = inputs.read_realtime_messages(spark, data_dir)
    tables = open_retained_stores(spark, root)
    tables["serving"] = stores.serving_table(spark, f"{root}/serving", NUMBERED_SERVING)
    data_by_store = {
        "lake": inputs.read_lake_readings(spark, data_dir),
        "serving": inputs.read_serving_readings(spark, data_dir),
        "latest_readings": parse_keyed_readings(messages),
        "hourly_metrics": hourly_metrics(
            parse_flat_readings(messages), logged_at=F.max("logged_at")
        ),
    }
    for store, df in data_by_store.items():
        tables[store].append(df)
    as_of = collect_time_value(
        read_dataset(spark, data_dir, "message_log"), F.max("logged_at")
    )
    return reclaim_storage(tables, as_of, RETENTION_PERIODS)


# Covers only the storage_reclaim_run columns that don't depend on the physical files.
RECLAIMED_ROWS_SQL = f"""
WITH {MESSAGES_CTE}, {FLAT_LAKE_CTE},
clock AS (SELECT max(logged_at) AS now FROM message_log),
judged (store, "time", expired) AS (
    SELECT 'lake', "timestamp", "timestamp" < (FROM clock) - INTERVAL 7 DAY FROM flat_lake
    UNION ALL
    SELECT 'serving', "timestamp", "timestamp" < (FROM clock) - INTERVAL 30 DAY
    FROM serving_readings
    UNION ALL
    SELECT 'latest_readings', "timestamp", logged_at <= (FROM clock) - INTERVAL 24 HOUR FROM latest
    UNION ALL
    SELECT 'hourly_metrics', window_start, max(logged_at) <= (FROM clock) - INTERVAL 24 HOUR
    FROM realtime GROUP BY city_name, window_start
)
SELECT store, count(*) FILTER (expired) AS removed, count(judged.store) - removed AS kept,
    min("time") FILTER (expired IS NOT TRUE) AS oldest_kept
FROM unnest({list(RETENTION_PERIODS)}) AS stores(store) LEFT JOIN judged USING (store)
GROUP BY store"""


def serving_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake into a keyed copy of the serving table and return each key's merge action."""
    root = new_scratch_path(spark, "merge")
    table = stores.keyed_serving_table(spark, f"{root}/serving")
    serving_quarantine = stores.serving_quarantine_table(
        spark, f"{root}/unkeyed_serving"
    )
    lake_quarantine = stores.serving_quarantine_table(spark, f"{root}/unkeyed_lake")
    serving.load_keyed_serving_table(
        inputs.read_serving_readings(spark, data_dir), table, serving_quarantine
    )
    serving.merge_lake(
        inputs.read_lake_readings(spark, data_dir), table, lake_quarantine
    )
    return serving.merge_actions(table)


SERVING_INCREMENTAL_MERGE_SQL = f"""
WITH {FLAT_LAKE_CTE},
stored AS (
    SELECT * FROM serving_readings
    QUALIFY row_number() OVER (PARTITION BY city_name, "timestamp", idx ORDER BY row_id DESC) = 1
),
incoming AS (
    SELECT *, true AS present FROM flat_lake
    QUALIFY row_number() OVER (
        PARTITION BY city_name, "timestamp", idx
        ORDER BY aqi DESC NULLS LAST, pm25 DESC NULLS LAST) = 1
)
SELECT city_name, "timestamp", idx, if(present, incoming.aqi, stored.aqi) AS aqi,
    if(present, incoming.pm25, stored.pm25) AS pm25,
    CASE WHEN row_id IS NULL THEN 'inserted' WHEN present THEN 'updated' ELSE 'kept' END AS action
FROM stored FULL JOIN incoming USING (city_name, "timestamp", idx)
WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL AND idx IS NOT NULL"""
