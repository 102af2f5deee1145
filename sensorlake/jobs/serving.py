"""Jobs that load the serving stores from the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.dashboards import count_rows_per_city
from sensorlake.operators.flatten import flatten_to_documents, flatten_to_serving_rows
from sensorlake.operators.hourly import hourly_metrics
from sensorlake.operators.messages import null_key_reason
from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.operators.shaping import filter_not_null
from sensorlake.reporting import LOG, write_report
from sensorlake.schemas import READING_KEY, REALTIME_MEASURES, SERVING
from sensorlake.sources.tables import (
    PartitionedTable,
    KeyedStore,
    KeyedTable,
    SourceOffset,
    Store,
    Table,
)


def sync_serving_table(lake_df: DataFrame, table: Store) -> int:
    """Overwrite the serving table with the flattened lake and return the number of rows written."""
    table.replace(flatten_to_serving_rows(lake_df))
    total = sum(
        city["count"]
        for city in write_report("rows per city", count_rows_per_city(table.read()))
    )
    LOG.info("serving table replaced with %d rows", total)
    return total


def sync_serving_incremental(lake: PartitionedTable, table: Table) -> None:
    """Append unprocessed lake writes to the serving table, reading only those writes' files.

    The source offset is committed atomically with the rows, so an interruption never loses or
    duplicates data. A table with no offset for this lake gets a full refresh.
    """
    manifest = lake.manifest()
    last_synced = table.manifest().marks.get(manifest.lineage)
    new_offset = SourceOffset(manifest.lineage, manifest.write_no)
    if manifest.write_no == (last_synced or 0):
        return
    new_rows_df = flatten_to_serving_rows(
        lake.read_writes(manifest, after=last_synced or 0)
    )
    if last_synced is None:
        table.replace(new_rows_df, mark=new_offset)
    else:
        table.append(new_rows_df, new_offset)
    LOG.info("serving table has caught up with write %d of the lake", manifest.write_no)


def sync_documents(lake_df: DataFrame, collection: Store) -> int:
    """Overwrite the collection with one flat document per lake row and return the count."""
    collection.replace(flatten_to_documents(lake_df))
    documents_df = collection.read()
    write_report("sample document", documents_df.limit(1))
    total = sum(
        city["count"]
        for city in write_report(
            "documents per city", count_rows_per_city(documents_df)
        )
    )
    if not total:
        LOG.warning("the lake is empty, so the collection now holds no documents")
    LOG.info("collection replaced with %d documents", total)
    return total


def backfill_hourly_metrics(lake_df: DataFrame, table: KeyedStore) -> None:
    """Recompute and upsert every hour with readings in the lake, leaving other hours unchanged."""
    table.create()
    table.upsert(hourly_metrics(flatten_to_serving_rows(lake_df, REALTIME_MEASURES)))


def load_keyed_serving_table(
    readings_df: DataFrame, table: KeyedStore, quarantine: Store
) -> None:
    """Initialize a keyed serving table from an unkeyed one, keeping the last row loaded per key."""
    table.create()
    table.replace(_deduplicate_by_key(readings_df, ["row_id"], quarantine))


def merge_lake(lake_df: DataFrame, table: KeyedStore, quarantine: Store) -> None:
    """Upsert the lake's readings as whole rows, without rewriting the table's other rows.

    Duplicate keys are resolved by highest aqi, then highest pm25. The remaining columns break any
    further ties, so merging the same lake again stores the same values.
    """
    priority_cols = ["aqi", "pm25"]
    tiebreak_cols = [
        name for name in SERVING.names if name not in (*READING_KEY, *priority_cols)
    ]
    table.create()
    table.upsert(
        _deduplicate_by_key(
            flatten_to_serving_rows(lake_df),
            [*priority_cols, *tiebreak_cols],
            quarantine,
        )
    )


def merge_actions(table: KeyedTable) -> DataFrame:
    """Return each key's aqi and pm25, and whether the last merge inserted, updated or kept it."""
    action = (
        F.when(F.max("write_no") < table.last_write_no(), "kept")
        .when(F.count("*") == 1, "inserted")
        .otherwise("updated")
    )
    latest_values = [F.max_by(name, "write_no").alias(name) for name in ("aqi", "pm25")]
    return (
        table.versions()
        .groupBy(*READING_KEY)
        .agg(*latest_values, action.alias("action"))
    )


def _deduplicate_by_key(
    df: DataFrame, order_cols: list[str], quarantine: Store
) -> DataFrame:
    """Return the top row per key. Overwrite the quarantine with rows that have a null key field."""
    null_key_df = df.where(" OR ".join(f"{name} IS NULL" for name in READING_KEY))
    quarantine.replace(null_key_df.withColumn("reason", null_key_reason(READING_KEY)))
    return get_latest_per_key(
        filter_not_null(df, *READING_KEY), READING_KEY, order_cols
    )
