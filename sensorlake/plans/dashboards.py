"""Queries for summaries, dashboard panels and long-term trends."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import dashboards, trends
from sensorlake.operators.flatten import flatten_to_documents
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import HOURS_CTE, aqi_band_sql, format_select_list
from sensorlake.schemas import MEASURES


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the serving table by city, ranked by mean AQI descending."""
    return dashboards.city_summary(inputs.read_serving_readings(spark, data_dir))


CITY_SUMMARY_SQL = """
SELECT city_name, count(*) AS records, round(10 * sum(aqi) / count(aqi)) / 10 AS avg_aqi,
    max(aqi) AS max_aqi, min("timestamp") AS oldest, max("timestamp") AS latest,
    row_number() OVER (ORDER BY avg_aqi DESC NULLS LAST, city_name NULLS LAST)::INTEGER AS position,
    sum(count(*)) OVER ()::BIGINT AS total_records
FROM serving_readings GROUP BY city_name"""


def document_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement documents per city, largest city first."""
    return dashboards.document_summary(
        flatten_to_documents(inputs.read_lake_readings(spark, data_dir), measures=())
    )


DOCUMENT_CITY_SUMMARY_SQL = """
SELECT city_name, count(*) AS documents, floor(avg(aqi) + 0.5)::INTEGER AS avg_aqi,
    max(aqi) AS max_aqi,
    row_number() OVER (ORDER BY count(*) DESC, city_name NULLS LAST)::INTEGER AS position
FROM lake_readings GROUP BY city_name"""


def city_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a status report line for each city."""
    return dashboards.status_lines(inputs.read_serving_readings(spark, data_dir))


CITY_STATUS_LINES_SQL = """
SELECT city_name, count(*) AS records,
    printf('  %s: %d records (avg AQI: %d)', city_name, count(*), round(avg(aqi))::BIGINT) AS line,
    row_number() OVER (ORDER BY count(*) DESC, city_name NULLS LAST)::INTEGER AS position
FROM serving_readings GROUP BY city_name"""


def aqi_trend(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute mean AQI by city and poll timestamp."""
    return dashboards.aqi_trend(
        inputs.read_serving_readings(spark, data_dir), start, end
    )


AQI_TREND_SQL = """
SELECT "timestamp", city_name, avg(aqi) AS avg_aqi
FROM serving_readings WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def latest_reading_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city."""
    return dashboards.latest_per_city(inputs.read_serving_readings(spark, data_dir))


LATEST_READING_PER_CITY_SQL = """
SELECT city_name, row_id, "timestamp", station_name, aqi, pm25
FROM serving_readings WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY "timestamp" DESC, row_id DESC) = 1"""


def newest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent readings across all cities."""
    return dashboards.newest_readings(inputs.read_serving_readings(spark, data_dir))


NEWEST_READINGS_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, row_id DESC)::INTEGER AS position,
    row_id, "timestamp", city_name, station_name, aqi, pm25
FROM serving_readings WHERE "timestamp" IS NOT NULL QUALIFY position <= 10"""


def station_latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics and AQI colour band for each station."""
    return dashboards.station_board(inputs.read_serving_readings(spark, data_dir))


STATION_LATEST_BOARD_SQL = f"""
SELECT city_name, station_name, "timestamp", idx, aqi, {aqi_band_sql("aqi")} AS band, {format_select_list("{}", MEASURES)}
FROM serving_readings
WHERE city_name IS NOT NULL AND station_name IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name, station_name ORDER BY "timestamp" DESC, row_id DESC) = 1"""


def aqi_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by city and AQI colour band."""
    return dashboards.band_counts(inputs.read_serving_readings(spark, data_dir))


AQI_BAND_COUNTS_SQL = f"""
SELECT city_name, {aqi_band_sql("aqi")} AS band, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share
FROM serving_readings GROUP BY city_name, band"""


def pm25_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by city and hour of day."""
    return dashboards.pm25_heatmap(inputs.read_serving_readings(spark, data_dir))


PM25_HOUR_HEATMAP_SQL = """
SELECT city_name, hour("timestamp")::INTEGER AS hour_of_day, count(pm25) AS pm25_count,
    avg(pm25) AS avg_pm25
FROM serving_readings WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def daily_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by city and day, including the most frequent dominant pollutant."""
    return trends.daily_rollup(inputs.read_serving_readings(spark, data_dir))


DAILY_CITY_ROLLUP_SQL = """
WITH dated AS (
    SELECT *, "timestamp"::DATE AS poll_date,
        count(*) OVER (PARTITION BY city_name, poll_date, dominant_pollutant) AS votes
    FROM serving_readings WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT city_name, poll_date, count(*) AS readings, count(DISTINCT idx) AS stations,
    avg(aqi) AS avg_aqi, min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(pm25) AS avg_pm25,
    first(dominant_pollutant ORDER BY votes DESC, dominant_pollutant)
        FILTER (WHERE dominant_pollutant != '') AS leading_pollutant
FROM dated GROUP BY city_name, poll_date"""


def rolling_day_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour AQI statistics per city for each hour with readings."""
    return trends.rolling_day(inputs.read_serving_readings(spark, data_dir))


ROLLING_DAY_AQI_SQL = f"""
WITH {HOURS_CTE}
SELECT h.city_name, h.window_start, sum(d.aqi_count)::BIGINT AS readings_24h,
    sum(d.aqi_sum) / sum(d.aqi_count) AS avg_aqi_24h, max(d.max_aqi) AS max_aqi_24h,
    count(*)::INTEGER AS hours_covered
FROM hours AS h JOIN hours AS d ON d.city_name = h.city_name
    AND d.window_start BETWEEN h.window_start - INTERVAL 23 HOUR AND h.window_start
GROUP BY h.city_name, h.window_start"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's episodes of consecutive hours with a mean AQI in the red band."""
    return trends.red_episodes(inputs.read_serving_readings(spark, data_dir))


POLLUTION_EPISODES_SQL = f"""
WITH {HOURS_CTE},
red AS (
    SELECT *, lag(window_start) OVER (PARTITION BY city_name ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 1 HOUR AS opens
    FROM hours WHERE avg_aqi >= 100
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY city_name ORDER BY window_start) AS episode
    FROM red
)
SELECT city_name, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 1 HOUR AS episode_end, count(*)::INTEGER AS hours,
    max(avg_aqi) AS peak_avg_aqi,
    first(window_start ORDER BY avg_aqi DESC, window_start) AS peak_hour
FROM numbered GROUP BY city_name, episode"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Pearson correlation with AQI per city."""
    return trends.aqi_correlations(inputs.read_serving_readings(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
SELECT city_name, measure, regr_count(aqi, v)::BIGINT AS pairs,
    CASE WHEN count(DISTINCT aqi) FILTER (WHERE v IS NOT NULL) > 1
        AND count(DISTINCT v) FILTER (WHERE aqi IS NOT NULL) > 1 THEN corr(aqi, v)
    END AS correlation
FROM serving_readings UNPIVOT INCLUDE NULLS (v FOR measure IN ({format_select_list("{}", MEASURES)}))
WHERE city_name IS NOT NULL GROUP BY city_name, measure"""


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's median, 95th and 99th percentile AQI."""
    return trends.aqi_percentiles(inputs.read_serving_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and measurement counts per day and overall."""
    return trends.active_stations(inputs.read_serving_readings(spark, data_dir))
