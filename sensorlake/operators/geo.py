"""Assign stations to cities with a spatial join on bounding boxes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import DECIMAL_PATTERN
from sensorlake.operators.joins import broadcast_if_small

_BOUNDS_PATTERN = r"\A" + ",".join([f" *{DECIMAL_PATTERN} *"] * 4) + r"\z"

# A city's bounding box overlaps a few grid cells; a global one overlaps about 16,000.
_CELL_DEGREES = 2


def parse_city_bounds(cities: DataFrame) -> DataFrame:
    """Return the south, north, west and east edges of each city with valid bounds.

    Bounds are ``lat1,lon1,lat2,lon2``: two opposite corners, in any order.
    """
    coordinates = F.split("bounds", ",").try_cast("array<double>")
    lat1, lon1, lat2, lon2 = (F.get(coordinates, index) for index in range(4))
    return cities.where(F.col("bounds").rlike(_BOUNDS_PATTERN)).select(
        "city_name",
        F.least(lat1, lat2).alias("south"),
        F.greatest(lat1, lat2).alias("north"),
        F.least(lon1, lon2).alias("west"),
        F.greatest(lon1, lon2).alias("east"),
    )


def find_invalid_bounds(cities: DataFrame) -> DataFrame:
    """Return cities that can't match any station because their bounds aren't four numbers."""
    is_valid = F.col("bounds").rlike(_BOUNDS_PATTERN)
    return cities.where(~F.coalesce(is_valid, F.lit(False))).select(
        "city_name", "bounds"
    )


def assign_stations(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per station and bounding box that contains it, edges included.

    Unmatched stations get one row with a null city. The grid cell is the join key, so a station
    is compared only with the boxes that overlap its cell.
    """
    box_cells = (
        parse_city_bounds(cities)
        .withColumn(
            "box_row", F.explode(F.sequence(_grid_row("south"), _grid_row("north")))
        )
        .withColumn(
            "box_column",
            F.explode(F.sequence(_grid_column("west"), _grid_column("east"))),
        )
    )
    join_conditions = [
        F.col("box_row") == _grid_row("lat"),
        F.col("box_column") == _grid_column("lon"),
        F.expr("lat BETWEEN south AND north AND lon BETWEEN west AND east"),
    ]
    box_count = F.count("city_name").over(Window.partitionBy("uid")).cast("int")
    joined_df = stations.join(broadcast_if_small(box_cells), join_conditions, "left")
    return joined_df.select(
        "uid", "city_name", "station_name", box_count.alias("box_count")
    )


def _grid_row(latitude_col: str) -> Column:
    return _grid_index(latitude_col, 90)


def _grid_column(longitude_col: str) -> Column:
    return _grid_index(longitude_col, 180)


def _grid_index(coordinate_col: str, max_degrees: int) -> Column:
    """Return a coordinate's grid cell index, clamping out-of-range values to the outermost cell."""
    clamped = F.least(
        F.greatest(coordinate_col, F.lit(-max_degrees)), F.lit(max_degrees)
    )
    return F.floor(clamped / _CELL_DEGREES)
