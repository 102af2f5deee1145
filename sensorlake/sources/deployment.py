"""Access a deployment's stores by name, for reports and ad-hoc SQL."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import MESSAGE, NESTED_READING, SERVING
from sensorlake.sources import stores
from sensorlake.sources.addresses import (
    open_keyed_table,
    open_log,
    open_table,
    read_serving,
)
from sensorlake.sources.datasets import create_empty_df
from sensorlake.sources.lake import read_lake

# Maps each store to the SQL view name used by dashboards.
VIEW_NAMES = {
    "log": "message_log",
    "lake": "lake_readings",
    "latest_readings": "latest_readings",
    "hourly_metrics": "hourly_metrics",
    "serving": "air_quality_data",
    "documents": "measurements",
    "forecasts": "aqi_predictions",
}

_SCHEMAS_IF_MISSING = {"log": MESSAGE, "lake": NESTED_READING, "serving": SERVING}


@dataclass(frozen=True)
class Deployment:
    """A set of stores, each at ``<root>/<name>`` unless overridden in ``elsewhere``."""

    spark: SparkSession
    root: str
    elsewhere: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        for name in self.elsewhere:
            if name not in VIEW_NAMES:
                raise ValueError(
                    f"unknown store {name!r}; choose from {', '.join(VIEW_NAMES)}"
                )

    def address(self, store: str) -> str:
        return self.elsewhere.get(store, f"{self.root}/{store}")

    def read(self, store: str) -> DataFrame:
        """Read a store, returning an empty DataFrame if its directory does not exist."""
        try:
            return self._read_existing(store)
        except FileNotFoundError:
            return create_empty_df(self.spark, _SCHEMAS_IF_MISSING[store])

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL against the stores' current data, registered under ``VIEW_NAMES``.

        Opening a store lists its files, so only stores mentioned in the statement are opened.
        """
        for store, view in VIEW_NAMES.items():
            if view in statement.lower():
                self.read(store).createOrReplaceTempView(view)
        return self.spark.sql(statement)

    def _read_existing(self, store: str) -> DataFrame:
        spark, address = self.spark, self.address(store)
        match store:
            case "log":
                return open_log(spark, address).read()
            case "lake":
                return read_lake(spark, address)
            case "latest_readings":
                return open_keyed_table(
                    spark, address, stores.latest_readings_table
                ).read()
            case "hourly_metrics":
                metrics_table = open_keyed_table(
                    spark, address, stores.hourly_metrics_table
                )
                return metrics_table.read(bookkeeping=True)
            case "serving":
                return read_serving(spark, address)
            case "documents":
                return open_table(spark, address, stores.document_collection).read()
            case "forecasts":
                return open_table(spark, address, stores.forecast_table).read()
        raise ValueError(f"unknown store {store!r}")
