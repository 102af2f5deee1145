"""Query plans for station location, identity resolution and data quality."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs.stations import assign_stations_to_cities
from sensorlake.operators import stations
from sensorlake.operators.identity import build_identity_groups
from sensorlake.operators.profiles import cluster_profiles, build_daily_profiles
from sensorlake.plans import inputs
from sensorlake.sources.datasets import read_dataset

_MEASURED = """
measured AS (
    SELECT *, make_timestamp(epoch_us(try_cast(measurement_time_iso AS TIMESTAMPTZ))) AS measured_at
    FROM serving_readings
    WHERE idx IS NOT NULL AND "timestamp" IS NOT NULL AND measured_at IS NOT NULL
)"""


def station_city_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each station to the configured cities whose bounding boxes contain it."""
    cities = read_dataset(spark, data_dir, "cities")
    return assign_stations_to_cities(read_dataset(spark, data_dir, "stations"), cities)


STATION_CITY_ASSIGNMENT_SQL = r"""
WITH boxes AS (
    SELECT city_name, try_cast(string_split(bounds, ',') AS DOUBLE[]) AS b FROM cities
    WHERE regexp_full_match(bounds || ',', '( *[+-]?\d+(\.\d+)? *,){4}')
)
SELECT uid, city_name, station_name, count(city_name) OVER (PARTITION BY uid)::INTEGER AS box_count
FROM stations LEFT JOIN boxes ON lat BETWEEN least(b[1], b[3]) AND greatest(b[1], b[3])
    AND lon BETWEEN least(b[2], b[4]) AND greatest(b[2], b[4])"""


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated polls to one row per station and measurement time."""
    return stations.distinct_measurements(inputs.read_serving_readings(spark, data_dir))


DISTINCT_MEASUREMENTS_SQL = f"""
WITH {_MEASURED}
SELECT idx, measured_at, count(*) AS copies, count(DISTINCT "timestamp") AS polls,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    first(aqi ORDER BY "timestamp" DESC, row_id DESC) AS aqi,
    first(pm25 ORDER BY "timestamp" DESC, row_id DESC) AS pm25, count(DISTINCT aqi) > 1 AS revised
FROM measured GROUP BY idx, measured_at"""


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's measurement age at poll time to detect stale or inactive stations."""
    return stations.freshness(inputs.read_serving_readings(spark, data_dir))


STATION_FRESHNESS_SQL = f"""
WITH {_MEASURED}
SELECT idx, count(*) AS readings,
    avg(epoch_us("timestamp") - epoch_us(measured_at)) / 1e6 AS avg_age_seconds,
    max(epoch_us("timestamp") - epoch_us(measured_at)) / 1e6 AS max_age_seconds,
    max("timestamp") AS last_polled, max(measured_at) AS last_measured,
    (epoch_us(max(last_polled) OVER ()) - epoch_us(last_measured)) / 1e6 AS silent_seconds
FROM measured GROUP BY idx"""


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a station was missing from its city's poll cycles."""
    return stations.polling_gaps(inputs.read_serving_readings(spark, data_dir))


POLLING_GAPS_SQL = """
WITH present AS (
    SELECT DISTINCT city_name, idx, "timestamp",
        dense_rank() OVER (PARTITION BY city_name ORDER BY "timestamp") AS cycle_no
    FROM serving_readings WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT city_name, idx, "timestamp" AS last_seen, lead("timestamp") OVER w AS next_seen,
    lead(cycle_no) OVER w - cycle_no - 1 AS missed_cycles
FROM present WHERE idx IS NOT NULL
WINDOW w AS (PARTITION BY city_name, idx ORDER BY "timestamp") QUALIFY missed_cycles > 0"""


def station_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find AQI outliers within each city and poll using the median absolute deviation."""
    return stations.outliers(inputs.read_serving_readings(spark, data_dir))


STATION_OUTLIERS_SQL = """
WITH polls AS (
    SELECT row_id, city_name, "timestamp", idx, aqi, median(aqi::DOUBLE) OVER w AS median_aqi
    FROM serving_readings
    WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL AND aqi IS NOT NULL
    WINDOW w AS (PARTITION BY city_name, "timestamp") QUALIFY count(*) OVER w >= 3
)
SELECT *, median(abs(aqi - median_aqi)) OVER (PARTITION BY city_name, "timestamp") AS mad
FROM polls QUALIFY abs(aqi - median_aqi) > 5 * greatest(mad, 1)"""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension that tracks name and location changes."""
    return stations.history(inputs.read_serving_readings(spark, data_dir))


STATION_HISTORY_SQL = """
WITH polls AS (
    SELECT idx, "timestamp", station_name, latitude, longitude FROM serving_readings
    WHERE idx IS NOT NULL AND "timestamp" IS NOT NULL
        AND station_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idx, "timestamp" ORDER BY row_id DESC) = 1
),
marked AS (
    SELECT *, lag((station_name, latitude, longitude)) OVER (PARTITION BY idx ORDER BY "timestamp")
        IS DISTINCT FROM (station_name, latitude, longitude) AS opens
    FROM polls
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY idx ORDER BY "timestamp")::INTEGER
        AS version_no
    FROM marked
)
SELECT idx, version_no, station_name, latitude, longitude, min("timestamp") AS valid_from,
    lead(valid_from) OVER (PARTITION BY idx ORDER BY version_no) AS valid_to, count(*) AS polls
FROM numbered GROUP BY idx, version_no, station_name, latitude, longitude"""


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs that belong to the same physical station, linked by shared URLs."""
    serving_urls = inputs.read_serving_readings(spark, data_dir).select(
        "idx", "station_url"
    )
    lake_urls = inputs.read_lake_readings(spark, data_dir).selectExpr(
        "idx", "city.url AS station_url"
    )
    return build_identity_groups(serving_urls.unionByName(lake_urls))


STATION_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE seen AS (
    SELECT idx, nullif(station_url, '') AS url FROM serving_readings WHERE idx IS NOT NULL
    UNION SELECT idx, nullif(city.url, '') FROM lake_readings WHERE idx IS NOT NULL
),
reach AS (
    SELECT idx, idx AS other FROM seen
    UNION
    SELECT reach.idx, b.idx FROM reach JOIN seen AS a ON a.idx = other JOIN seen AS b USING (url)
),
members AS (SELECT idx, min(other) AS group_id FROM reach GROUP BY idx),
sizes AS (
    SELECT group_id, count(DISTINCT idx) AS group_size, count(DISTINCT url) AS url_count
    FROM members JOIN seen USING (idx) GROUP BY group_id
)
SELECT idx, group_id, group_size, url_count FROM members JOIN sizes USING (group_id)"""


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily AQI profile in local time."""
    return cluster_profiles(
        build_daily_profiles(inputs.read_serving_readings(spark, data_dir))
    )
