"""Convert raw provider responses to reading messages, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from sensorlake.functions.json_text import (
    extract_valid_object,
    build_json_object,
    extract_raw_json,
    to_json_string,
    parse_json_object,
)
from sensorlake.functions.times import poll_time
from sensorlake.operators.shaping import compute_once, first_null_label, filter_not_null
from sensorlake.schemas import NESTED_READING, REJECTED_TOPIC, TEXT, TOPICS, struct_of

# Keys required in a response's data, in validation order. Their values may be null.
REQUIRED_KEYS = (
    "aqi",
    "city.name",
    "city.geo",
    "time.s",
    "time.tz",
    "time.v",
    "time.iso",
)

# Default JSON values for missing optional keys; any other missing key becomes null.
_DEFAULTS = {
    "city.location": '""',
    "iaqi": "{}",
    "attributions": "[]",
    "forecast": "{}",
}

# Message fields set by the poller; the rest come from the response's data.
_POLL_FIELDS = ("fetch_timestamp", "city_name")
_DATA_SCHEMA = StructType(
    [field for field in NESTED_READING if field.name not in _POLL_FIELDS]
)
_REQUIRED_DATA_SCHEMA = StructType(
    [_DATA_SCHEMA["aqi"], _DATA_SCHEMA["city"], _DATA_SCHEMA["time"]]
)

_REJECTION_REASON_SQL = """CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status != 200 THEN 'http_error'
    WHEN as_variant IS NULL THEN 'malformed_json'
    WHEN as_variant.status IS DISTINCT FROM 'ok' THEN 'status_not_ok'
    WHEN absent IS NOT NULL THEN 'missing_key'
END"""


def find_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return responses that fail validation, with ``reason`` and the first ``missing_key``."""
    return filter_not_null(
        _validate_responses(responses, _REQUIRED_DATA_SCHEMA), "reason"
    ).drop("as_variant")


def responses_to_messages(
    responses: DataFrame,
    topics: Sequence[str] = TOPICS,
    rejected_topic: str = REJECTED_TOPIC,
) -> DataFrame:
    """Convert each valid response to one reading message per topic, preserving JSON value types.

    Invalid responses are routed to ``rejected_topic`` unchanged, with the rejection reason. City
    and station are also returned as columns, so messages can be identified without parsing them.
    """
    is_valid = F.col("reason").isNull()
    parsed_body = F.when(
        is_valid,
        F.from_json("body", struct_of(data=_with_leaf_type(_DATA_SCHEMA, TEXT))),
    )
    reading_json = build_json_object(
        {name: to_json_string(name) for name in _POLL_FIELDS}
        | _extract_json_fields(_DATA_SCHEMA)
    )
    rejection_json = F.to_json(F.struct(*responses.columns, "reason", "missing_key"))
    messages = compute_once(
        _validate_responses(responses, _DATA_SCHEMA), "as_text", parsed_body
    ).select(
        "response_id",
        "station_uid",
        "city_name",
        F.col("as_text.data.city.name").alias("station_name"),
        F.when(is_valid, F.lit(list(topics)))
        .otherwise(F.lit([rejected_topic]))
        .alias("topic"),
        F.when(is_valid, reading_json).otherwise(rejection_json).alias("payload"),
    )
    return messages.withColumn("topic", F.explode("topic"))


def cycle_report(responses: DataFrame) -> DataFrame:
    """Count polled stations, requests, accepted responses and timeouts per poll cycle and city."""
    return (
        _validate_responses(responses, _REQUIRED_DATA_SCHEMA)
        .groupBy(poll_time(), "city_name")
        .agg(
            F.count_distinct("station_uid").alias("stations"),
            F.count("*").alias("requests"),
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count_if(reason = 'no_response') AS timeouts"),
        )
    )


def _validate_responses(responses: DataFrame, data_schema: StructType) -> DataFrame:
    """Parse and validate responses, using variant leaves to distinguish nulls from missing keys."""
    schema = struct_of(status=TEXT, data=_with_leaf_type(data_schema, VariantType()))
    parsed_df = compute_once(
        responses, "scan", parse_json_object(F.col("body"), schema)
    )
    return (
        compute_once(parsed_df, "as_variant", extract_valid_object(F.col("scan")))
        .withColumn(
            "absent",
            first_null_label({f"as_variant.data.{key}": key for key in REQUIRED_KEYS}),
        )
        .withColumn("reason", F.expr(_REJECTION_REASON_SQL))
        .withColumn(
            "missing_key", F.when(F.col("reason") == "missing_key", F.col("absent"))
        )
        .drop("scan", "absent")
    )


def _with_leaf_type(data_type: DataType, leaf_type: DataType) -> DataType:
    """Replace every non-struct type with ``leaf_type``, preserving the struct nesting."""
    if not isinstance(data_type, StructType):
        return leaf_type
    return struct_of(
        **{
            field.name: _with_leaf_type(field.dataType, leaf_type)
            for field in data_type
        }
    )


def _extract_json_fields(schema: StructType, prefix: str = "") -> dict[str, Column]:
    """Extract each field's raw JSON from the response, using its default if missing."""
    json_fields = {}
    for field in schema:
        key = prefix + field.name
        if isinstance(field.dataType, StructType):
            json_fields[field.name] = build_json_object(
                _extract_json_fields(field.dataType, f"{key}.")
            )
        else:
            json_fields[field.name] = extract_raw_json(
                f"as_variant.data.{key}",
                f"as_text.data.{key}",
                _DEFAULTS.get(key, "null"),
            )
    return json_fields
