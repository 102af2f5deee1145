"""Dashboard panels and data quality reports that run against a deployment's stores."""

from pyspark.sql import DataFrame

from sensorlake.forecasting import hourly_models
from sensorlake.forecasting.features import with_row_id
from sensorlake.operators import (
    dashboards,
    hourly,
    issued,
    lake_contents,
    log_health,
    stations,
    trends,
)
from sensorlake.operators.status import get_layer_status
from sensorlake.sources.deployment import Deployment

# Maps each report name to its operator, followed by the operator's input stores.
REPORTS = {
    "city_summary": (dashboards.city_summary, "serving"),
    "city_status_lines": (dashboards.status_lines, "serving"),
    "aqi_trend": (dashboards.aqi_trend, "serving"),
    "latest_reading_per_city": (dashboards.latest_per_city, "serving"),
    "newest_readings": (dashboards.newest_readings, "serving"),
    "station_latest_board": (dashboards.station_board, "serving"),
    "aqi_band_counts": (dashboards.band_counts, "serving"),
    "pm25_hour_heatmap": (dashboards.pm25_heatmap, "serving"),
    "daily_city_rollup": (trends.daily_rollup, "serving"),
    "rolling_day_aqi": (trends.rolling_day, "serving"),
    "pollution_episodes": (trends.red_episodes, "serving"),
    "feature_correlations": (trends.aqi_correlations, "serving"),
    "approx_aqi_percentiles": (trends.aqi_percentiles, "serving"),
    "approx_active_stations": (trends.active_stations, "serving"),
    "distinct_measurements": (stations.distinct_measurements, "serving"),
    "station_freshness": (stations.freshness, "serving"),
    "polling_gaps": (stations.polling_gaps, "serving"),
    "station_outliers": (stations.outliers, "serving"),
    "station_history": (stations.history, "serving"),
    "city_autoregression": (hourly_models.autoregression, "serving"),
    "document_city_summary": (dashboards.document_summary, "documents"),
    "recent_readings_per_city": (dashboards.recent_readings, "latest_readings"),
    "recent_windows_per_city": (hourly.recent_windows, "hourly_metrics"),
    "city_comparison": (hourly.compare_cities, "hourly_metrics"),
    "lambda_hourly_merge": (hourly.merge_layers, "lake", "hourly_metrics"),
    "sensor_completeness": (lake_contents.sensor_completeness, "lake"),
    "attribution_coverage": (lake_contents.agency_coverage, "lake"),
    "provider_outlook_rows": (lake_contents.newest_outlooks, "lake"),
    "provider_outlook_accuracy": (lake_contents.outlook_accuracy, "lake"),
    "topic_offset_report": (log_health.offset_report, "log"),
    "topic_reconciliation": (log_health.reconcile_topics, "log"),
    "arrival_delay_report": (log_health.arrival_delays, "log"),
    "forecast_city_summary": (issued.forecasts_per_city, "forecasts"),
    "latest_forecasts": (issued.furthest_forecasts, "forecasts"),
    "current_forecast_view": (issued.current_forecasts, "forecasts"),
    "forecast_accuracy": (issued.accuracy_by_lead, "forecasts", "serving"),
}


def run_report(deployment: Deployment, name: str) -> DataFrame:
    """Run the named report from ``REPORTS`` against the current contents of its stores."""
    if name not in REPORTS:
        raise ValueError(f"there is no report named {name}")
    operator, *stores = REPORTS[name]
    return operator(*[_read_report_input(deployment, store) for store in stores])


def deployment_status(deployment: Deployment) -> DataFrame:
    """Return the row count of each topic and store. A missing store counts as empty."""
    read = deployment.read
    realtime_dfs = (read("latest_readings"), read("hourly_metrics"))
    return get_layer_status(
        read("log"), read("lake"), read("serving"), read("forecasts"), realtime_dfs
    )


def _read_report_input(deployment: Deployment, store: str) -> DataFrame:
    """Read a store. A synced serving table has no ``row_id``, so add a content-based tiebreaker."""
    df = deployment.read(store)
    return with_row_id(df) if store == "serving" else df
