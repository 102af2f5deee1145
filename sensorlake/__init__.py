"""Air-quality telemetry on Spark: ingestion, realtime tables, serving reports and forecasts."""

__version__ = "0.1.0"
