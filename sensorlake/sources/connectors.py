"""External database tables, accessed through Spark connectors.

These can be used wherever a job accepts a ``Store`` or ``KeyedStore``. The connector JAR must be on
the classpath. Executors read and write their partitions in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.session import use_utc

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
MONGODB_FORMAT = "mongodb"


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, read and written with at most ``connections`` concurrent connections.

    The database populates the ``generated`` columns. ``replace`` truncates the table to preserve
    its indexes and grants; unlike replacing a file-backed table, this is not atomic.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: StructType
    generated: Sequence[str] = ()
    connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        use_utc(self.spark)
        df = self._query(self.name, self._time_ranges())
        return _cast_to_schema(df, self.schema)

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def _time_ranges(self) -> dict[str, str]:
        """Return JDBC options that range-partition the read on the ``timestamp`` column."""
        query = f'(SELECT MIN("timestamp") AS lo, MAX("timestamp") AS hi FROM {self.name}) AS ends'
        lower, upper = (
            self._query(query, {}).selectExpr("string(lo)", "string(hi)").first()
        )
        if lower is None:
            return {}
        options = {
            "partitionColumn": "timestamp",
            "lowerBound": lower,
            "upperBound": upper,
        }
        return {**options, "numPartitions": str(self.connections)}

    def _query(self, table: str, options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.read.options(fetchsize=10_000, **options)
        return reader.jdbc(self.url, table, properties=dict(self.properties))

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = df.select(*self.schema.names).drop(*self.generated).write
        writer = writer.options(
            truncate=True, batchsize=10_000, numPartitions=self.connections
        )
        writer.jdbc(self.url, self.name, mode, dict(self.properties))


@dataclass(frozen=True)
class ConnectorTable:
    """A table backed by a Spark data source. Atomicity of ``replace`` depends on the connector."""

    spark: SparkSession
    format: str
    schema: StructType
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if any(name.lower() == "path" for name in self.options):
            raise ValueError("files belong in a Table, which never overwrites them")

    def read(self) -> DataFrame:
        use_utc(self.spark)
        return _cast_to_schema(
            self.spark.read.load(format=self.format, **self.options), self.schema
        )

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def _save(self, df: DataFrame, mode: str) -> None:
        df.select(*self.schema.names).write.save(
            format=self.format, mode=mode, **self.options
        )


@dataclass(frozen=True, kw_only=True)
class KeyedConnectorTable(ConnectorTable):
    """A table whose database treats every insert as an upsert by primary key."""

    key: Sequence[str]
    version: Sequence[str] = ()

    def read(self, bookkeeping: bool = False) -> DataFrame:
        """Read the table. ``bookkeeping`` is ignored, as database tables have no such columns."""
        return super().read()

    def read_city(self, city: str) -> DataFrame:
        """Read one city. It is the partition key, so only the nodes that store it are queried."""
        df = self.read()
        return df.where(df["city_name"] == city)

    def create(self) -> None:
        """Fail fast if columns are missing. The table's DDL is managed in the database."""
        self.read()

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, deduplicating by ``version`` if set, since parallel inserts would race."""
        self.append(
            get_latest_per_key(df, self.key, self.version) if self.version else df
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([df[column.name].cast(column.dataType) for column in schema])
