"""Decimal number pattern, exact integer arithmetic and error metrics."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this avoids a cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array as a single constant; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def mean_half_away(column: str, decimals: int = 0) -> Column:
    """Average an integer column to ``decimals`` places, rounding half away from zero."""
    scale, total = 10**decimals, F.sum(column)
    magnitude = _divide_half_up(scale * F.abs(total), F.count(column))
    return F.when(total < 0, -magnitude).otherwise(magnitude) / scale


def mean_half_up(column: str) -> Column:
    """Average an integer column to the nearest integer, rounding half towards positive infinity."""
    return _divide_half_up(F.sum(column), F.count(column))


def error_metrics(column: str, weight: Column | int = 1) -> list[Column]:
    """Aggregate non-null errors into ``mae``, ``rmse`` and ``bias``, with frequency ``weight``."""
    error = F.col(column)
    total_weight = F.sum(F.when(error.isNotNull(), weight))
    return [
        (F.sum(F.abs(error) * weight) / total_weight).alias("mae"),
        F.sqrt(F.sum(error * error * weight) / total_weight).alias("rmse"),
        (F.sum(error * weight) / total_weight).alias("bias"),
    ]


def _divide_half_up(total: Column, count: Column) -> Column:
    """Compute floor(total / count + 1/2) in integers, as floating-point error can misround ties."""
    dividend = 2 * total + count
    divisor = F.nullifzero(2 * count)
    return integer_divide(dividend - F.pmod(dividend, divisor), divisor)
