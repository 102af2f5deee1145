"""Health checks for the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import truncate_to_hour, micros_between
from sensorlake.operators.hourly import WATERMARK_DELAY
from sensorlake.operators.messages import parse_flat_readings
from sensorlake.operators.shaping import filter_not_null
from sensorlake.schemas import HISTORICAL_TOPIC, REALTIME_KEY, REALTIME_TOPIC

_PROBLEM_EXPR = """CASE
    WHEN historical_count = 0 THEN 'missing_historical'
    WHEN realtime_count = 0 THEN 'missing_realtime'
    ELSE 'count_differs'
END"""


def offset_report(messages: DataFrame) -> DataFrame:
    """Return message count, offset range, missing offsets and bytes per topic and log partition."""
    return messages.groupBy("topic", "log_partition").agg(
        F.count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.expr("max(log_offset) + 1 AS end_offset"),
        F.expr(
            "greatest(max(log_offset) + 1 - min(log_offset) - count(*), 0) AS missing_offsets"
        ),
        F.expr("coalesce(sum(length(payload)), 0) AS payload_bytes"),
        F.max("logged_at").alias("last_logged_at"),
    )


def reconcile_topics(
    messages: DataFrame,
    historical: str = HISTORICAL_TOPIC,
    realtime: str = REALTIME_TOPIC,
) -> DataFrame:
    """Return the readings whose message counts differ between the two topics."""
    topic = F.col("topic")
    readings = parse_flat_readings(
        messages.where(topic.isin(historical, realtime)), measures=()
    )
    return (
        filter_not_null(readings, *REALTIME_KEY)
        .groupBy(*REALTIME_KEY)
        .agg(
            F.count_if(topic == historical).alias("historical_count"),
            F.count_if(topic == realtime).alias("realtime_count"),
        )
        .where("historical_count != realtime_count")
        .withColumn("problem", F.expr(_PROBLEM_EXPR))
    )


def arrival_delays(
    messages: DataFrame, grace_period: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute poll-to-log latency per topic and hour of poll time.

    ``after_closing`` counts messages that arrived ``grace_period`` or more after their window
    ended. A live hourly stream may drop them as late data, so use it to tune the grace period.
    """
    delay_seconds = micros_between("timestamp", "logged_at") / 1e6
    late_cutoff = truncate_to_hour() + F.expr(
        f"INTERVAL 1 HOUR + INTERVAL {grace_period}"
    )
    return (
        filter_not_null(parse_flat_readings(messages, measures=()), "timestamp")
        .groupBy("topic", truncate_to_hour().alias("window_start"))
        .agg(
            F.count("*").alias("messages"),
            F.avg(delay_seconds).alias("avg_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
            F.count_if(F.col("logged_at") >= late_cutoff).alias("after_closing"),
        )
    )
