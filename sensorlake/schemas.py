"""Schemas, keys and constants for the input datasets and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases`` followed by ``fields`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# The two topics that every reading is published to.
REALTIME_TOPIC = "air-quality-realtime"
HISTORICAL_TOPIC = "air-quality-historical"
TOPICS = (REALTIME_TOPIC, HISTORICAL_TOPIC)

# The dead-letter topic for responses that can't be parsed into readings.
REJECTED_TOPIC = "air-quality-rejected"

# Maps each measure's column name to the provider's key under ``iaqi``.
SENSOR_KEYS = {
    "pm25": "pm25",
    "pm10": "pm10",
    "ozone": "o3",
    "no2": "no2",
    "so2": "so2",
    "co": "co",
    "temperature": "t",
    "humidity": "h",
    "pressure": "p",
    "wind_speed": "w",
}
MEASURES = tuple(SENSOR_KEYS)
REALTIME_MEASURES = ("pm25", "pm10", "temperature", "humidity")
FEATURES = ("aqi", *MEASURES)

# A forecast model uses WINDOW consecutive readings to predict the next HORIZON AQI values.
WINDOW = 24
HORIZON = 6

# The unique key of a logged message, and the sort columns that define arrival order.
MESSAGE_KEY = ("topic", "log_partition", "log_offset")
ARRIVAL_ORDER = ("logged_at", "log_partition", "log_offset")

# Realtime tables key stations by name; the lake and the serving table key them by ID.
REALTIME_KEY = ("city_name", "timestamp", "station_name")
READING_KEY = ("city_name", "timestamp", "idx")
HOUR_KEY = ("city_name", "window_start")

MESSAGE = struct_of(
    topic=TEXT, log_partition=INT, log_offset=LONG, logged_at=TIMESTAMP, payload=BYTES
)
ARRIVAL = struct_of(logged_at=TIMESTAMP, log_partition=INT, log_offset=LONG)

# ``city`` describes the station, and ``dominentpol`` is the provider's own spelling.
NESTED_READING = struct_of(
    fetch_timestamp=TEXT,
    city_name=TEXT,
    idx=LONG,
    aqi=INT,
    dominentpol=TEXT,
    city=struct_of(name=TEXT, geo=ArrayType(DOUBLE), url=TEXT, location=TEXT),
    time=struct_of(s=TEXT, tz=TEXT, v=INT, iso=TEXT),
    iaqi=MapType(TEXT, struct_of(v=DOUBLE)),
    attributions=ArrayType(struct_of(name=TEXT, url=TEXT)),
    forecast=MapType(TEXT, TEXT),
)

_POLL = struct_of(fetch_timestamp=TEXT, city_name=TEXT, idx=LONG, aqi=INT)
_MEASUREMENT = struct_of(
    station_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    station_url=TEXT,
    measurement_time=TEXT,
    measurement_time_iso=TEXT,
    **dict.fromkeys(MEASURES, DOUBLE),
)
DOCUMENT = struct_of(_POLL, struct_of(dominentpol=TEXT), _MEASUREMENT)
SERVING = struct_of(
    _POLL, struct_of(dominant_pollutant=TEXT), _MEASUREMENT, timestamp=TIMESTAMP
)
NUMBERED_SERVING = struct_of(struct_of(row_id=LONG), SERVING)

LATEST_READING = struct_of(
    city_name=TEXT,
    timestamp=TIMESTAMP,
    station_name=TEXT,
    aqi=INT,
    **dict.fromkeys(REALTIME_MEASURES, DOUBLE),
)
HOURLY_METRICS = struct_of(
    city_name=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_aqi=DOUBLE,
    max_aqi=INT,
    min_aqi=INT,
    **{f"avg_{measure}": DOUBLE for measure in REALTIME_MEASURES},
    record_count=LONG,
)
CITY_GAUGE = struct_of(
    city_name=TEXT,
    polled_at=TIMESTAMP,
    stations=LONG,
    avg_aqi=DOUBLE,
    worst_station=TEXT,
    band=TEXT,
)
BAND_CHANGE = struct_of(
    idx=LONG, changed_at=TIMESTAMP, from_band=TEXT, to_band=TEXT, aqi=INT
)
FORECAST = struct_of(
    id=LONG, aqi=INT, city=TEXT, timestamp=TIMESTAMP, created_at=TIMESTAMP
)
LIVE_FORECAST = struct_of(
    city_name=TEXT,
    step=INT,
    timestamp=TIMESTAMP,
    predicted_aqi=DOUBLE,
    window_mean_aqi=DOUBLE,
)

DATASETS = {
    "cities": struct_of(city_name=TEXT, lat=DOUBLE, lon=DOUBLE, bounds=TEXT),
    "stations": struct_of(uid=LONG, station_name=TEXT, lat=DOUBLE, lon=DOUBLE),
    "feed_responses": struct_of(
        response_id=LONG,
        fetch_timestamp=TEXT,
        city_name=TEXT,
        station_uid=LONG,
        http_status=INT,
        body=TEXT,
    ),
    "message_log": MESSAGE,
    "lake_readings": NESTED_READING,
    "serving_readings": NUMBERED_SERVING,
    "export_lines": struct_of(
        line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "window_files": struct_of(file_id=LONG, city_name=TEXT, csv_text=TEXT),
    "issued_forecasts": FORECAST,
    "scorer_runs": struct_of(
        run_id=LONG, city_name=TEXT, base_time=TIMESTAMP, exit_code=INT, printed=TEXT
    ),
}
