"""The colour bands of the air quality index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bounds of the yellow and red bands.
YELLOW_MIN_AQI = 50
RED_MIN_AQI = 100


def aqi_band(column: str = "aqi") -> Column:
    """Classify AQI as green, yellow or red, or as unknown if it is null."""
    aqi = F.col(column)
    return (
        F.when(aqi >= RED_MIN_AQI, "red")
        .when(aqi >= YELLOW_MIN_AQI, "yellow")
        .when(aqi.isNotNull(), "green")
        .otherwise("unknown")
    )
