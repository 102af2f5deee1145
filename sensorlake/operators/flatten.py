"""Flatten the data lake's nested readings and filter them by poll date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import poll_time
from sensorlake.schemas import DOCUMENT, MEASURES, SENSOR_KEYS

# Maps each flat column to its path in a nested reading; unlisted columns keep their name.
_NESTED_FIELD_PATHS = {
    "station_name": "city.name",
    "latitude": "get(city.geo, 0)",
    "longitude": "get(city.geo, 1)",
    "station_url": "city.url",
    "measurement_time": "time.s",
    "measurement_time_iso": "time.iso",
}


def flatten_to_documents(
    lake: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Flatten readings to the 21 measurement document fields, optionally with fewer ``measures``.

    Missing values become null and never raise an error.
    """
    base_columns = [name for name in DOCUMENT.names if name not in MEASURES]
    return lake.selectExpr(
        *[f"{_NESTED_FIELD_PATHS.get(name, name)} AS {name}" for name in base_columns],
        *[f"iaqi['{SENSOR_KEYS[name]}'].v AS {name}" for name in measures],
    )


def flatten_to_serving_rows(
    lake: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Flatten readings to the 22 serving columns: the document fields plus the poll time.

    ``dominentpol`` is renamed to ``dominant_pollutant``.
    """
    flat_df = flatten_to_documents(lake, measures).withColumnRenamed(
        "dominentpol", "dominant_pollutant"
    )
    return flat_df.select("*", poll_time())


def filter_by_poll_date(
    lake: DataFrame, start_date: date | None, end_date: date | None = None
) -> DataFrame:
    """Filter readings by UTC poll date; ``start_date`` and ``end_date`` are optional and inclusive.

    The wider string comparisons are pushed down to the Parquet scan so it can skip the rest of the
    history. Their one-day margin covers poll times written with a UTC offset.
    """
    raw_timestamp = F.col("fetch_timestamp")
    poll_date = F.to_date(poll_time())
    if start_date is not None:
        lake = lake.where(
            (raw_timestamp >= _format_offset_date(start_date, -1))
            & (poll_date >= start_date)
        )
    if end_date is not None:
        lake = lake.where(
            (raw_timestamp < f"{_format_offset_date(end_date, 1)}~")
            & (poll_date <= end_date)
        )
    return lake


def _format_offset_date(base_date: date, offset_days: int) -> str:
    """Format ``base_date`` plus ``offset_days`` as an ISO date, clamped to the supported range."""
    return str(
        date.fromordinal(
            min(max(base_date.toordinal() + offset_days, 1), date.max.toordinal())
        )
    )
