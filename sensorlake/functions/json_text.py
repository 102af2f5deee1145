"""JSON parsing and serialization. Parsing is strict about syntax and lenient about types."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from sensorlake.schemas import TEXT, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# The key is random so that input data cannot forge the end-of-input sentinel.
_SENTINEL = f"mark_{uuid.uuid4().hex[:12]}"


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object once. Use ``extract_valid_object`` to unwrap the result.

    ``from_json`` alone ignores anything after the first value, and returns the same nulls for
    truncated input as for ``{}``. The text is therefore wrapped in an array, followed by a
    sentinel. It is exactly one value if and only if the sentinel is the array's second element.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = struct_of(schema, **{_SENTINEL: BooleanType()})
    return F.from_json(
        wrapped_json,
        struct_of(**{_SENTINEL: ArrayType(element_schema)}, fault=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def extract_valid_object(parsed: Column) -> Column:
    """Return the parsed object, or null unless the input was exactly one complete JSON object.

    Fields with mismatched types are null. Both type mismatches and syntax errors mark a record as
    corrupt, and only corrupt records are parsed again to distinguish the two.
    """
    corrupt_record = parsed["fault"]
    is_well_formed = F.from_json(
        corrupt_record, struct_of(fault=TEXT), _STRICT_JSON_OPTIONS
    )["fault"].isNull()
    has_sentinel = F.get(parsed[_SENTINEL], 1)[_SENTINEL]
    return F.when(
        has_sentinel & (corrupt_record.isNull() | is_well_formed),
        F.get(parsed[_SENTINEL], 0),
    )


def cast_variant(variant: Column, data_type: DataType) -> Column:
    """Cast a variant using ``from_json`` type rules. Mismatched values and fields become null."""
    document = F.to_json(F.struct(variant.alias("value")))
    return F.from_json(document, struct_of(value=data_type), _STRICT_JSON_OPTIONS)[
        "value"
    ]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variants keep the last value of a duplicate key, like ``from_json``, instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def extract_raw_json(variant_sql: str, text_sql: str, default: str = "null") -> Column:
    """Rebuild a field's JSON from its variant and string parses, or return ``default`` if absent.

    Each parse alone is lossy: as a string, "85" loses its quotes and null looks absent; as a
    variant, 85.0 becomes 85. Strings are the only JSON values that can be cast to binary.
    """
    return F.expr(f"""CASE
        WHEN {variant_sql} IS NULL THEN '{default}'
        WHEN try_cast({variant_sql} AS binary) IS NOT NULL THEN {_json_quote_sql(text_sql)}
        ELSE coalesce({text_sql}, 'null')
    END""")


def to_json_string(column: str) -> Column:
    """Serialize a string column as a JSON value."""
    return F.expr(_json_quote_sql(column))


def build_json_object(members: Mapping[str, Column]) -> Column:
    """Build a JSON object from values that are already serialized as JSON."""
    template = ",".join(f'"{name}":%s' for name in members)
    return F.format_string(f"{{{template}}}", *members.values())


def _json_quote_sql(column: str) -> str:
    """Return SQL that JSON-quotes a string via a one-element array, as ``to_json`` rejects scalars."""
    return f"btrim(to_json(array({column})), '[]')"
