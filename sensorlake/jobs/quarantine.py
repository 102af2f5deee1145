"""Jobs that quarantine invalid records with their reject reason and raw input."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensorlake.operators.feed import find_rejected_responses
from sensorlake.operators.messages import parse_flat_readings, with_reject_reason
from sensorlake.reporting import LOG
from sensorlake.sources.tables import KeyedStore


def quarantine_responses(responses: DataFrame, quarantine: KeyedStore) -> None:
    """Quarantine responses that can't be parsed into readings, including their bodies."""
    quarantine.upsert(find_rejected_responses(responses))


def quarantine_messages(messages: DataFrame, quarantine: KeyedStore) -> dict[str, int]:
    """Quarantine messages without a key, including their payloads; return good and bad counts."""
    observation = Observation()
    validated_df = with_reject_reason(
        parse_flat_readings(messages, measures=())
    ).observe(
        observation,
        F.expr("count_if(reason IS NULL) AS good"),
        F.count("reason").alias("bad"),
    )
    quarantine.upsert(validated_df.where("reason IS NOT NULL"))
    LOG.info("%(good)d good messages, %(bad)d quarantined", observation.get)
    return observation.get


def quarantine_rejected_rows(batch_df: DataFrame, quarantine: KeyedStore) -> None:
    """Quarantine the rows of a cached micro-batch that have a reject reason; most batches have none."""
    rejected_df = batch_df.where("reason IS NOT NULL")
    if not rejected_df.isEmpty():
        quarantine.upsert(rejected_df)
