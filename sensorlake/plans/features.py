"""Queries for each feature engineering step of the forecasting pipeline."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.forecasting import sequences
from sensorlake.forecasting.features import (
    prepare_feature_rows,
    impute_series,
    resample_hourly,
)
from sensorlake.forecasting.splits import split_sequences
from sensorlake.jobs.exports import export_recent_window
from sensorlake.jobs.features import (
    fit_holdout_scaler,
    prepare_inference_windows,
    scale_features,
)
from sensorlake.operators.csv_files import parse_window_files
from sensorlake.plans import inputs
from sensorlake.plans.shared_sql import (
    FILLED_FEATURES_SQL,
    SCALED_FEATURES_SQL,
    SERIES_CTE,
    format_select_list,
)
from sensorlake.schemas import FEATURES
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import read_dataset


def feature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features per city using forward fill, then backward fill, then zero."""
    features_df = prepare_feature_rows(inputs.read_serving_readings(spark, data_dir))
    return impute_series(features_df).drop("position", "series_rows")


FEATURE_GAP_FILL_SQL = f"WITH {SERIES_CTE} SELECT * EXCLUDE (row_no, n) FROM filled"


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale imputed features to [0, 1] with a saved scaler and add the inverse-transformed AQI."""
    return scale_features(
        inputs.read_serving_readings(spark, data_dir), new_scratch_path(spark, "scaler")
    )


FEATURE_SCALING_SQL = f"""
WITH {SERIES_CTE}
SELECT row_id, city_name, {SCALED_FEATURES_SQL}, filled.aqi AS aqi_restored FROM filled"""


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding-window sequences of 24 imputed, scaled input rows and six AQI targets."""
    return sequences.training_sequences(inputs.read_serving_readings(spark, data_dir))


TRAINING_SEQUENCES_SQL = f"""
WITH {SERIES_CTE}, scaled AS (SELECT city_name, row_id, row_no, n, {SCALED_FEATURES_SQL} FROM filled)
SELECT city_name, row_no AS seq_no, row_id AS first_row_id,
    list([{format_select_list("{}")}]) OVER (w ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS inputs,
    list(aqi) OVER (w ROWS BETWEEN 24 FOLLOWING AND 29 FOLLOWING) AS targets
FROM scaled WINDOW w AS (PARTITION BY city_name ORDER BY row_no) QUALIFY row_no <= n - 30"""


def sequence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sequences 80/20 into training and validation sets by position."""
    return split_sequences(inputs.read_serving_readings(spark, data_dir))


SEQUENCE_SPLIT_SQL = f"""
WITH {SERIES_CTE}
SELECT city_name, row_no AS seq_no, row_id AS first_row_id,
    row_number() OVER (ORDER BY city_name, row_no) AS position,
    if(position > count(*) OVER () - ceil(count(*) OVER () / 5), 'val', 'train') AS split
FROM series WHERE row_no <= n - 30"""


def per_city_split_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler with the end of each city's series held out, and count out-of-range values."""
    readings_df = inputs.read_serving_readings(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "holdout")
    return fit_holdout_scaler(
        readings_df, f"{scratch_dir}/scaler", f"{scratch_dir}/split_points"
    )


PER_CITY_SPLIT_SCALER_SQL = f"""
WITH {SERIES_CTE},
sided AS (
    SELECT n - 30 - ceil((n - 30) / 5) AS t, t > 0 AND row_no <= t + 29 AS trains,
        {format_select_list("{}::DOUBLE AS {}")}
    FROM series WHERE n > 30
),
cells AS (SELECT * FROM sided UNPIVOT (v FOR feature IN ({format_select_list("{}")}))),
ranges AS (
    SELECT feature, coalesce(min(v) FILTER (WHERE trains), 0) AS min_value,
        coalesce(max(v) FILTER (WHERE trains), 0) AS max_value
    FROM unnest({list(FEATURES)}) AS names (feature) LEFT JOIN cells USING (feature)
    GROUP BY feature
)
SELECT feature, min_value, max_value, count(v) FILTER (WHERE trains) AS train_values,
    count(v) FILTER (WHERE NOT trains) AS held_out_values,
    count(v) FILTER (WHERE NOT trains AND (v < min_value OR v > max_value)) AS outside_range
FROM ranges LEFT JOIN cells USING (feature) GROUP BY feature, min_value, max_value"""


def inference_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest 24 readings, imputed and scaled for inference."""
    readings_df = inputs.read_serving_readings(spark, data_dir)
    return prepare_inference_windows(readings_df, new_scratch_path(spark, "skipped"))


INFERENCE_WINDOWS_SQL = f"""
WITH {SERIES_CTE},
windows AS (
    SELECT city_name, (row_no - n + 24)::INTEGER AS position, row_id, {FILLED_FEATURES_SQL}
    FROM series WHERE n >= 24 AND row_no > n - 24
    WINDOW w AS (PARTITION BY city_name ORDER BY row_no)
)
SELECT city_name, position, row_id, {SCALED_FEATURES_SQL} FROM windows"""


def hourly_feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's features to a continuous hourly series."""
    return resample_hourly(inputs.read_serving_readings(spark, data_dir))


HOURLY_FEATURE_GRID_SQL = f"""
WITH means AS (
    SELECT city_name, date_trunc('hour', "timestamp") AS window_start, count(*) AS readings,
        {format_select_list("avg({}) AS {}")}
    FROM serving_readings WHERE city_name IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT city_name,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR))
            AS window_start
    FROM means GROUP BY city_name
)
SELECT city_name, window_start, coalesce(readings, 0) AS readings, {FILLED_FEATURES_SQL}
FROM grid LEFT JOIN means USING (city_name, window_start)
WINDOW w AS (PARTITION BY city_name ORDER BY window_start)"""


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's forecast eligibility and training sequence count."""
    cities_df = read_dataset(spark, data_dir, "cities")
    return sequences.eligibility(
        cities_df, inputs.read_serving_readings(spark, data_dir)
    )


FORECAST_ELIGIBILITY_SQL = """
WITH names AS (SELECT city_name FROM cities UNION SELECT city_name FROM serving_readings)
SELECT city_name, city_name IN (SELECT city_name FROM cities) AS configured,
    count("timestamp") AS readings, count(DISTINCT date_trunc('hour', "timestamp")) AS hours,
    greatest(readings - 30, 0) AS sequences,
    CASE WHEN readings = 0 THEN 'no_data' WHEN readings < 24 THEN 'too_few_rows' ELSE 'ok' END
        AS status
FROM names LEFT JOIN serving_readings USING (city_name)
WHERE city_name IS NOT NULL GROUP BY city_name"""


def recent_window_export(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Export a random city's latest 24 feature rows to a CSV window file and return them."""
    readings_df = inputs.read_serving_readings(spark, data_dir)
    return export_recent_window(readings_df, new_scratch_path(spark, "window"), seed)


def window_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns, row count and numeric values of each submitted CSV window file."""
    parsed_df = parse_window_files(inputs.window_files(spark, data_dir))
    return parsed_df.select("file_id", "status", "row_count", "missing_columns")


WINDOW_FILE_VALIDATION_SQL = rf"""
WITH files AS (
    SELECT file_id, [
        string_split(line, ',') FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line != ''
    ] AS lines
    FROM window_files
),
placed AS (
    SELECT *, list_position(lines[1], feature) AS place
    FROM (SELECT *, unnest({list(FEATURES)}) AS feature, unnest(range(11)) AS feature_no FROM files)
),
checked AS (
    SELECT file_id, greatest(max(len(lines)) - 1, 0)::INTEGER AS row_count,
        coalesce(string_agg(feature, ',' ORDER BY feature_no) FILTER (WHERE place IS NULL), '')
            AS missing_columns,
        bool_or(list_bool_or([
            NOT regexp_full_match(cells[place], '([+-]?\d+(\.\d+)?)?') FOR cells IN lines[2:]
        ])) AS has_bad_value
    FROM placed GROUP BY file_id
)
SELECT file_id,
    CASE WHEN missing_columns != '' THEN 'missing_columns' WHEN row_count != 24 THEN 'wrong_length'
        WHEN has_bad_value THEN 'bad_value' ELSE 'ok' END AS status,
    row_count, missing_columns
FROM checked"""
