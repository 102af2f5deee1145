"""CTEs and SQL fragments shared by the query plans' DuckDB statements."""

from collections.abc import Iterable

from sensorlake.schemas import FEATURES, REALTIME_MEASURES, SENSOR_KEYS


def format_select_list(template: str, columns: Iterable[str] = FEATURES) -> str:
    """Build a SELECT list by substituting each column name into ``template``."""
    return ", ".join(template.replace("{}", column) for column in columns)


def json_integer(document: str, path: str, sql_type: str = "INTEGER") -> str:
    return _json_value(document, path, ("BIGINT", "UBIGINT"), sql_type)


def json_number(document: str, path: str) -> str:
    return _json_value(document, path, ("BIGINT", "UBIGINT", "DOUBLE"), "DOUBLE")


def _json_value(
    document: str, path: str, json_types: tuple[str, ...], sql_type: str
) -> str:
    return f"""CASE WHEN json_type({document}, '{path}') IN {json_types}
        THEN try_cast(json_extract_string({document}, '{path}') AS {sql_type}) END"""


def json_object(text: str) -> str:
    document = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({document}) = 'OBJECT' THEN {document} END"


def aqi_band_sql(aqi: str) -> str:
    return f"""CASE WHEN {aqi} < 50 THEN 'green' WHEN {aqi} < 100 THEN 'yellow'
        WHEN {aqi} >= 100 THEN 'red' ELSE 'unknown' END"""


_MESSAGE_MEASURES_SQL = ", ".join(
    f"{json_number('doc', f'$.iaqi.{key}.v')} AS {name}"
    for name, key in SENSOR_KEYS.items()
)

# messages: all logged messages, parsed.
# realtime: realtime topic messages with a non-null city and timestamp.
# latest: realtime deduplicated by city, poll time and station name, keeping the last arrival.
MESSAGES_CTE = f"""
messages AS (
    SELECT *,
        try_cast(json_extract_string(doc, '$.fetch_timestamp') AS TIMESTAMP) AS "timestamp",
        json_extract_string(doc, '$.city_name') AS city_name,
        json_extract_string(doc, '$.city.name') AS station_name,
        {json_integer("doc", "$.idx", "BIGINT")} AS idx,
        {json_integer("doc", "$.aqi")} AS aqi,
        {_MESSAGE_MEASURES_SQL}
    FROM (SELECT *, {json_object("try(decode(payload))")} AS doc FROM message_log)
),
realtime AS (
    SELECT *, date_trunc('hour', "timestamp") AS window_start FROM messages
    WHERE topic = 'air-quality-realtime' AND city_name IS NOT NULL AND "timestamp" IS NOT NULL
),
latest AS (
    SELECT * FROM realtime WHERE station_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, "timestamp", station_name
        ORDER BY logged_at DESC, log_partition DESC, log_offset DESC) = 1
)"""

_LAKE_MEASURES_SQL = ", ".join(
    f"iaqi['{key}'].v AS {name}" for name, key in SENSOR_KEYS.items()
)

# flat_lake: lake readings flattened to the serving schema.
FLAT_LAKE_CTE = f"""
flat_lake AS (
    SELECT fetch_timestamp, city_name, idx, aqi, dominentpol AS dominant_pollutant,
        city.name AS station_name, city.geo[1] AS latitude, city.geo[2] AS longitude,
        city.url AS station_url, "time".s AS measurement_time, "time".iso AS measurement_time_iso,
        {_LAKE_MEASURES_SQL}, try_cast(fetch_timestamp AS TIMESTAMP) AS "timestamp"
    FROM lake_readings
)"""

# hours: hourly aggregates per city over readings with a non-null AQI.
HOURS_CTE = """
hours AS (
    SELECT city_name, date_trunc('hour', "timestamp") AS window_start,
        count(*) AS aqi_count, sum(aqi) AS aqi_sum, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
    FROM serving_readings
    WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
)"""

# Impute null features over window ``w``: forward fill, then backward fill, then default to 0.
FILLED_FEATURES_SQL = format_select_list("""coalesce(
        last_value({} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value({} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        0)::DOUBLE AS {}""")

# Min-max scale the features using their ranges in ``filled``.
SCALED_FEATURES_SQL = format_select_list("""({} - (SELECT min({}) FROM filled))
        / (SELECT coalesce(nullif(max({}) - min({}), 0), 1) FROM filled) AS {}""")

# series: each city's rows, numbered in time order; filled: series with null features imputed.
SERIES_CTE = f"""
series AS (
    SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY "timestamp", row_id) AS row_no,
        count(*) OVER (PARTITION BY city_name) AS n
    FROM serving_readings WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL
),
filled AS (
    SELECT row_id, city_name, "timestamp", {FILLED_FEATURES_SQL}, row_no, n
    FROM series WINDOW w AS (PARTITION BY city_name ORDER BY row_no)
)"""

# SELECT list for the hourly metrics; requires grouping by city_name and window_start.
HOURLY_COLUMNS_SQL = f"""city_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    {format_select_list("avg({}) AS avg_{}", REALTIME_MEASURES)}, count(*) AS record_count"""
