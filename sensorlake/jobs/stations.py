"""Job that determines which stations to poll for each city."""

from pyspark.sql import DataFrame

from sensorlake.operators.geo import assign_stations, find_invalid_bounds
from sensorlake.reporting import LOG, iter_json_lines


def assign_stations_to_cities(
    stations_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Match each station to the cities containing it, and warn about cities with invalid bounds."""
    for city in iter_json_lines(find_invalid_bounds(cities_df)):
        LOG.warning("these bounds can't be read and match no station: %s", city)
    return assign_stations(stations_df, cities_df)
