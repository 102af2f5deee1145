"""CREATE TABLE statements for tables that can be stored in an external database.

Spark can't declare primary keys or generated IDs, so the database owner runs these once.
"""

from pyspark.sql.types import StructType

from sensorlake.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP
from sensorlake.sources.tables import KeyedTable

GENERATED_ID = "id"

_CQL_TYPES = {
    TEXT: "text",
    INT: "int",
    LONG: "bigint",
    DOUBLE: "double",
    TIMESTAMP: "timestamp",
}
_POSTGRES_TYPES = {**_CQL_TYPES, DOUBLE: "double precision"}


def build_postgres_ddl(table_name: str, schema: StructType) -> str:
    """Build PostgreSQL DDL. An ``id`` column, if present, becomes an identity primary key."""
    types = {column.name: _POSTGRES_TYPES[column.dataType] for column in schema}
    if GENERATED_ID in types:
        types[GENERATED_ID] += " GENERATED ALWAYS AS IDENTITY PRIMARY KEY"
    return _build_create_table_sql(
        table_name, [f'"{column}" {sql_type}' for column, sql_type in types.items()]
    )


def build_cassandra_ddl(table_name: str, table: KeyedTable) -> str:
    """Build Cassandra DDL, partitioning by the first key column and clustering by the rest.

    The first clustering column is sorted in descending order.
    """
    partition_key, *clustering_cols = table.key
    column_defs = [
        f"{column.name} {_CQL_TYPES[column.dataType]}" for column in table.schema
    ]
    primary_key = ", ".join([f"({partition_key})", *clustering_cols])
    statement = _build_create_table_sql(
        table_name, [*column_defs, f"PRIMARY KEY ({primary_key})"]
    )
    if clustering_cols:
        statement += f" WITH CLUSTERING ORDER BY ({clustering_cols[0]} DESC)"
    return statement


def _build_create_table_sql(table_name: str, definitions: list[str]) -> str:
    body = ",\n".join(f"    {definition}" for definition in definitions)
    return f"CREATE TABLE IF NOT EXISTS {table_name} (\n{body}\n)"
