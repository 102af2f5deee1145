"""Column expressions for parsing CSV text.

``from_csv`` pads short lines and accepts unclosed quotes; both must be detected in legacy exports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sensorlake.schemas import DOUBLE, TIMESTAMP

_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'

# A plain cast would also accept "NaN" or "1d" as a double, and "0417" as a year.
_TYPE_PATTERNS = {
    DOUBLE: r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z",
    TIMESTAMP: r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z",
}


def non_empty_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(F.split(text, r"\r?\n"), "")


def has_unclosed_quote(line: Column) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2 == 1


def has_field_count(line: Column, count: int) -> Column:
    """Check that a line has balanced quotes and exactly ``count`` fields."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},){{{count - 1}}}{_FIELD_PATTERN}\z")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. Empty fields become null."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.transform(fields, _unquote)


def try_cast_field(field_sql: str, data_type: DataType) -> Column:
    """Cast the SQL expression ``field_sql`` to ``data_type``, returning null for invalid values."""
    cast_sql = f"try_cast({field_sql} AS {data_type.simpleString()})"
    if data_type not in _TYPE_PATTERNS:
        return F.expr(cast_sql)
    return F.expr(
        f"if({field_sql} RLIKE r'{_TYPE_PATTERNS[data_type]}', {cast_sql}, NULL)"
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.contains('"'), unquoted)
        .otherwise(field)
    )
