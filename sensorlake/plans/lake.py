"""Query plans for the data lake's storage layout and nested columns."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs.lake import (
    read_city_history,
    build_partition_report,
    rewrite_lake,
    storage_report,
)
from sensorlake.operators import lake_contents
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import FLAT_LAKE_CTE, json_integer, json_object
from sensorlake.schemas import SENSOR_KEYS
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import dataset_path

_OUTLOOK_ENTRIES = f"""
outlooks AS (
    SELECT idx, city_name, try_cast(fetch_timestamp AS TIMESTAMP) AS polled_at,
        {json_object("forecast['daily']")} AS doc
    FROM lake_readings WHERE polled_at IS NOT NULL
),
pollutants AS (SELECT *, unnest(json_keys(doc)) AS pollutant FROM outlooks),
listed AS (
    SELECT *, unnest(json_extract(json_extract(doc, '/' || pollutant), '$[*]')) AS entry
    FROM pollutants
),
entries AS (
    SELECT idx, city_name, polled_at, pollutant,
        try_strptime(json_extract_string(entry, '$.day'), '%Y-%m-%d')::DATE AS outlook_date,
        {json_integer("entry", "$.avg")} AS avg_value,
        {json_integer("entry", "$.max")} AS max_value,
        {json_integer("entry", "$.min")} AS min_value
    FROM listed WHERE outlook_date IS NOT NULL AND avg_value IS NOT NULL
)"""


def lake_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake and report row, file and byte counts for each city partition."""
    return storage_report(spark, inputs.write_scratch_lake(spark, data_dir))


def lake_city_lookup(
    spark: SparkSession, data_dir: str, city: str = "Marrowgate"
) -> DataFrame:
    """Write the lake and read one city's history from its partition."""
    return read_city_history(spark, inputs.write_scratch_lake(spark, data_dir), city)


LAKE_CITY_LOOKUP_SQL = f"""
WITH {FLAT_LAKE_CTE}
SELECT "timestamp", idx, station_name, aqi, pm25 FROM flat_lake WHERE city_name = 'Marrowgate'"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake by city and day, and return statistics for each new partition."""
    lake_path = new_scratch_path(spark, "compacted")
    rewrite_lake(spark, dataset_path(data_dir, "lake_readings"), lake_path)
    return build_partition_report(spark, lake_path)


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sensor key per city, including keys that the serving table drops."""
    return lake_contents.sensor_completeness(inputs.read_lake_readings(spark, data_dir))


SENSOR_COMPLETENESS_SQL = f"""
WITH sized AS (
    SELECT city_name, iaqi, count(*) OVER (PARTITION BY city_name) AS city_rows
    FROM lake_readings WHERE city_name IS NOT NULL
),
sensors AS (
    SELECT city_name, city_rows, unnest(map_keys(iaqi)) AS sensor, unnest(map_values(iaqi)).v AS v
    FROM sized
)
SELECT city_name, sensor, count(v) AS value_count, count(v) / city_rows AS completeness,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value,
    sensor IN {tuple(SENSOR_KEYS.values())} AS served
FROM sensors GROUP BY city_name, sensor, city_rows"""


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, stations and cities attributed to each agency."""
    return lake_contents.agency_coverage(inputs.read_lake_readings(spark, data_dir))


ATTRIBUTION_COVERAGE_SQL = """
WITH credits AS (
    SELECT *, unnest(list_distinct([credit.name FOR credit IN attributions])) AS agency
    FROM lake_readings
)
SELECT agency, count(*) AS readings, count(DISTINCT idx) AS stations,
    count(DISTINCT city_name) AS cities, max(try_cast(fetch_timestamp AS TIMESTAMP)) AS last_polled
FROM credits GROUP BY agency"""


def provider_outlook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's latest forecast per station, pollutant and day."""
    return lake_contents.newest_outlooks(inputs.read_lake_readings(spark, data_dir))


PROVIDER_OUTLOOK_ROWS_SQL = f"""
WITH {_OUTLOOK_ENTRIES}
SELECT idx, pollutant, outlook_date, polled_at, avg_value, max_value, min_value
FROM entries WHERE idx IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY idx, pollutant, outlook_date
    ORDER BY polled_at DESC, avg_value DESC, max_value DESC NULLS LAST, min_value DESC NULLS LAST
) = 1"""


def provider_outlook_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the provider's PM2.5 forecasts against observations by city and lead day."""
    return lake_contents.outlook_accuracy(inputs.read_lake_readings(spark, data_dir))


PROVIDER_OUTLOOK_ACCURACY_SQL = f"""
WITH {_OUTLOOK_ENTRIES}, {FLAT_LAKE_CTE},
issued AS (
    SELECT DISTINCT city_name, polled_at::DATE AS poll_date, outlook_date, avg_value FROM entries
    WHERE pollutant = 'pm25' AND city_name IS NOT NULL AND outlook_date >= poll_date
),
observed AS (
    SELECT city_name, "timestamp"::DATE AS outlook_date, avg(pm25) AS pm25
    FROM flat_lake GROUP BY ALL
)
SELECT city_name, (outlook_date - poll_date)::INTEGER AS lead_days, count(*) AS outlooks,
    count(pm25) AS scored, avg(abs(avg_value - pm25)) AS mae, avg(avg_value - pm25) AS bias
FROM issued LEFT JOIN observed USING (city_name, outlook_date) GROUP BY ALL"""
