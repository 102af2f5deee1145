"""Parse logged messages into readings. Parsing supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.json_text import (
    allow_duplicate_keys,
    extract_valid_object,
    parse_json_object,
    cast_variant,
)
from sensorlake.functions.times import poll_time
from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.operators.shaping import compute_once, first_null_label, filter_not_null
from sensorlake.schemas import (
    ARRIVAL_ORDER,
    DOUBLE,
    INT,
    LONG,
    NESTED_READING,
    READING_KEY,
    REALTIME_KEY,
    REALTIME_MEASURES,
    REALTIME_TOPIC,
    SENSOR_KEYS,
    TEXT,
    struct_of,
)

# Reject reason for each null key column, in order of precedence.
_NULL_KEY_REASONS = {
    "timestamp": "bad_timestamp",
    "city_name": "null_city",
    "station_name": "null_station",
    "idx": "null_idx",
}

_VARIANT_FALLBACK_SCHEMA = """city struct<geo: array<variant>>,
    iaqi map<string, variant>, attributions array<variant>"""

# Matches values that may be a JSON number, boolean, array or object parsed as a string.
_MAYBE_NON_STRING_PATTERN = r"^(?:true$|false$|[-0-9\[{])"


def parse_nested_readings(messages: DataFrame) -> DataFrame:
    """Parse each message into all ten nested columns, its poll ``timestamp`` and ``malformed``.

    The parser nulls a whole array or map if one element has the wrong type. The few payloads that
    may be affected are reparsed as variants and cast element by element.
    """
    allow_duplicate_keys(messages.sparkSession)
    needs_reparse = F.expr(
        "mistyped AND (city.geo IS NULL OR iaqi IS NULL OR attributions IS NULL)"
    )
    reparsed = F.when(
        needs_reparse, F.from_json(_payload_text(), _VARIANT_FALLBACK_SCHEMA)
    )
    sensor_type = NESTED_READING["iaqi"].dataType.valueType
    agency_type = NESTED_READING["attributions"].dataType.elementType
    geo = F.transform("again.city.geo", lambda value: cast_variant(value, DOUBLE))
    sensors = F.transform_values(
        "again.iaqi", lambda _, value: cast_variant(value, sensor_type)
    )
    agencies = F.transform(
        "again.attributions", lambda value: cast_variant(value, agency_type)
    )
    recovered_cols = {
        "city": F.col("city").withField("geo", F.coalesce("city.geo", geo)),
        "iaqi": F.coalesce("iaqi", sensors),
        "attributions": F.coalesce("attributions", agencies),
    }
    parsed = _parse(messages, NESTED_READING).withColumn("again", reparsed)
    return parsed.withColumns(recovered_cols).drop("again", "mistyped")


def parse_flat_readings(
    messages: DataFrame, measures: Sequence[str] = REALTIME_MEASURES
) -> DataFrame:
    """Parse each message into its key columns, idx, aqi, the given ``measures`` and ``malformed``.

    The pruned schema lets the parser skip forecasts and attributions, the bulk of a payload.
    """
    station_schema = struct_of(name=TEXT)
    schema = struct_of(
        fetch_timestamp=TEXT, city_name=TEXT, idx=LONG, aqi=INT, city=station_schema
    )
    if measures:
        sensors_schema = struct_of(
            **{SENSOR_KEYS[name]: struct_of(v=DOUBLE) for name in measures}
        )
        schema = struct_of(schema, iaqi=sensors_schema)
    return _parse(messages, schema).selectExpr(
        *messages.columns,
        "malformed",
        "city_name",
        "timestamp",
        "city.name AS station_name",
        "idx",
        "aqi",
        *[f"iaqi.{SENSOR_KEYS[name]}.v AS {name}" for name in measures],
    )


def filter_by_topic(messages: DataFrame, topic: str = REALTIME_TOPIC) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def parse_keyed_readings(
    messages: DataFrame, measures: Sequence[str] = REALTIME_MEASURES
) -> DataFrame:
    """Return key, values and arrival order for messages with a city, poll time and station name."""
    valid_readings = filter_not_null(
        parse_flat_readings(messages, measures), *REALTIME_KEY
    )
    return valid_readings.selectExpr(*REALTIME_KEY, "aqi", *measures, *ARRIVAL_ORDER)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest message per city, poll time and station, as the realtime readings table does."""
    return get_latest_per_key(readings, REALTIME_KEY, ARRIVAL_ORDER)


def null_key_reason(key_cols: Sequence[str]) -> Column:
    """Return the reject reason for a null in ``key_cols``, or null if the key is complete."""
    reasons = {
        name: reason for name, reason in _NULL_KEY_REASONS.items() if name in key_cols
    }
    return first_null_label(reasons)


def with_reject_reason(
    readings: DataFrame, key_cols: Sequence[str] = REALTIME_KEY, *extra_reasons: Column
) -> DataFrame:
    """Add the ``reason`` a parsed message can't be stored under ``key_cols``, or null if it can.

    Only rejected messages keep their raw payload, for the quarantine.
    """
    malformed_reason = F.when(F.col("malformed"), "malformed_json")
    reason = F.coalesce(malformed_reason, null_key_reason(key_cols), *extra_reasons)
    validated = readings.withColumn("reason", reason)
    return validated.withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))


def with_lake_reject_reason(readings: DataFrame) -> DataFrame:
    """Apply ``with_reject_reason`` with the lake's key, also requiring a JSON string city name."""
    raw_city_name = F.from_json(_payload_text(), "city_name variant")["city_name"]
    is_mistyped = F.col("city_name").rlike(_MAYBE_NON_STRING_PATTERN) & (
        F.schema_of_variant(raw_city_name) != "STRING"
    )
    return with_reject_reason(
        readings, READING_KEY, F.when(is_mistyped, "mistyped_city")
    )


def _payload_text() -> Column:
    return F.expr("CAST(payload AS string)")


def _parse(messages: DataFrame, schema: StructType) -> DataFrame:
    parsed = compute_once(messages, "scan", parse_json_object(_payload_text(), schema))
    readings = compute_once(
        parsed, "reading", extract_valid_object(F.col("scan"))
    ).selectExpr(
        *messages.columns,
        "reading IS NULL AS malformed",
        "reading IS NOT NULL AND scan.fault IS NOT NULL AS mistyped",
        *[f"reading.{name}" for name in schema.names],
    )
    return readings.select("*", poll_time())
