"""Single-city lookups for the realtime dashboard, served only from the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.ranking import top_n_overall
from sensorlake.sources.tables import KeyedStore


def city_panel(
    latest_readings: KeyedStore,
    hourly_metrics: KeyedStore,
    city: str,
    readings: int = 20,
    hours: int = 5,
) -> DataFrame:
    """Return a city's latest readings and hourly metrics, each with ``source`` and ``position``.

    Only partitions that can contain the city are scanned. An unknown city returns no rows.
    """
    newest_first = [F.desc("timestamp"), "station_name"]
    readings_df = top_n_overall(
        latest_readings.read_city(city), newest_first, readings
    ).selectExpr(
        "'latest_readings' AS source",
        "position",
        "timestamp",
        "station_name",
        "aqi",
        "pm25",
    )
    hourly_df = top_n_overall(
        hourly_metrics.read_city(city), [F.desc("window_start")], hours
    )
    hourly_df = hourly_df.selectExpr(
        "'hourly_metrics' AS source",
        "position",
        "window_start AS timestamp",
        "avg_aqi",
        "max_aqi",
        "record_count",
    )
    return readings_df.unionByName(hourly_df, allowMissingColumns=True)
