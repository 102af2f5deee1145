"""Parse CSV text stored in table rows: legacy export lines and submitted forecast windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.csv_text import (
    has_field_count,
    has_unclosed_quote,
    non_empty_lines,
    split_fields,
    try_cast_field,
)
from sensorlake.functions.numbers import DECIMAL_PATTERN
from sensorlake.operators.shaping import compute_once
from sensorlake.schemas import FEATURES, SERVING, WINDOW

_NUMERIC_ROW_PATTERN = rf"\A(?:(?:{DECIMAL_PATTERN})?,)*+(?:{DECIMAL_PATTERN})?\z"


def find_malformed_export_lines(lines: DataFrame) -> DataFrame:
    """Return non-header lines that don't split into the serving columns, with a ``reason``."""
    line = F.col("line_text")
    reason = F.when(has_unclosed_quote(line), "unclosed_quote").otherwise(
        "wrong_field_count"
    )
    malformed_lines = lines.where("line_no != 1").where(
        ~has_field_count(line, len(SERVING))
    )
    return malformed_lines.withColumn("reason", reason)


def parse_export_rows(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``line_id`` and the serving columns; unparseable values become null."""
    line = F.col("line_text")
    valid_lines = lines.where("line_no != 1").where(has_field_count(line, len(SERVING)))
    columns = [
        try_cast_field(f"get(fields, {index})", field.dataType).alias(field.name)
        for index, field in enumerate(SERVING)
    ]
    return compute_once(valid_lines, "fields", split_fields(line)).select(
        "line_id", *columns
    )


def parse_window_files(files: DataFrame) -> DataFrame:
    """Validate each ``csv_text`` and extract the model input from the valid files.

    Adds ``row_count``, ``missing_columns`` and ``status`` (missing_columns, wrong_length,
    bad_value or ok). When the status is ok, ``window`` holds the rows with values in ``FEATURES``
    order, regardless of the file's column order. Empty or missing cells become null.
    """
    is_numeric = F.array_join(F.flatten("cells"), ",").rlike(_NUMERIC_ROW_PATTERN)
    status = (
        F.when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("row_count") != WINDOW, "wrong_length")
        .when(is_numeric, "ok")
        .otherwise("bad_value")
    )
    feature_values = F.col("cells").try_cast("array<array<double>>")
    return compute_once(_with_feature_cells(files), "status", status).select(
        *files.columns,
        "status",
        "row_count",
        "missing_columns",
        F.when(F.col("status") == "ok", feature_values).alias("window"),
    )


def _with_feature_cells(files: DataFrame) -> DataFrame:
    """Add ``row_count``, ``missing_columns`` and, if both pass validation, the feature ``cells``."""

    def extract_feature_cells(row: Column) -> Column:
        return F.transform(
            "places", lambda index: F.nullif(F.get(row, index), F.lit(""))
        )

    features = F.lit(list(FEATURES))
    feature_indices = F.transform(
        features, lambda name: F.array_position("header", name).cast("int") - 1
    )
    files = compute_once(files, "lines", non_empty_lines("csv_text"))
    files = compute_once(
        files, "header", F.split(F.coalesce(F.get("lines", 0), F.lit("")), ",")
    )
    files = compute_once(files, "places", feature_indices).withColumns(
        {
            "row_count": F.greatest(F.size("lines") - 1, F.lit(0)),
            "missing_columns": F.array_join(F.array_except(features, "header"), ","),
        }
    )
    rows = F.transform(F.slice("lines", 2, WINDOW), lambda line: F.split(line, ","))
    has_valid_shape = (F.col("missing_columns") == "") & (F.col("row_count") == WINDOW)
    return compute_once(
        files,
        "cells",
        F.when(has_valid_shape, F.transform(rows, extract_feature_cells)),
    )
