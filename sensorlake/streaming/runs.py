"""Helpers for starting, awaiting and resetting streaming queries."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.sources.folders import Location

ZERO_INTERVAL = "0 seconds"

# Without a trigger interval, an idle stream would list its source a hundred times a second.
REALTIME_INTERVAL = "5 seconds"

_RUN_DIR_PATTERN = re.compile(r"run-(\d+)")
_POLL_SECONDS = 0.2

StreamStarter = Callable[[], StreamingQuery]


@dataclass(frozen=True)
class StreamCheckpoint:
    """The location of a stream's offsets and state, with one checkpoint directory per run."""

    spark: SparkSession
    path: str

    @classmethod
    def recorded_under(cls, spark: SparkSession, path: str) -> list[StreamCheckpoint]:
        """Return the stream checkpoints found at ``path`` or in its immediate subdirectories."""
        paths = [path, *(f"{path}/{name}" for name in Location(spark, path).names())]
        return [
            checkpoint
            for checkpoint in (cls(spark, path) for path in paths)
            if checkpoint._run_numbers()
        ]

    @property
    def run_no(self) -> int:
        return max(self._run_numbers(), default=1)

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/run-{self.run_no}"

    def stream_id(self) -> str:
        """Return a started run's query ID, which is unique to the run and stable across restarts."""
        return json.loads(
            Location(self.spark, f"{self.checkpoint}/metadata").read_text()
        )["id"]

    def reset(self) -> int:
        """Reset a stopped stream's offsets and state, keeping its tables. Return the new ``run_no``."""
        run_no = self.run_no + 1
        Location(self.spark, f"{self.path}/run-{run_no}").make_folder()
        return run_no

    def _run_numbers(self) -> list[int]:
        matches = map(
            _RUN_DIR_PATTERN.fullmatch, Location(self.spark, self.path).names()
        )
        return [int(match[1]) for match in matches if match]


def start(
    writer: DataStreamWriter, checkpoint: StreamCheckpoint, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream, triggered every ``interval``. If None, process the backlog and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", checkpoint.checkpoint)
        .start()
    )


def foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` sink. ``handler`` must be idempotent because batches can be replayed."""
    return df.writeStream.foreachBatch(lambda batch_df, _batch_id: handler(batch_df))


def run_streams(*starters: StreamStarter) -> None:
    """Run streams concurrently until all terminate. If one fails, stop the others and raise."""
    with ExitStack() as stack:
        active_queries = []
        for starter in starters:
            active_queries.append(starter())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


def await_stream(query: StreamingQuery) -> None:
    """Wait for a stream to terminate, and stop it if the wait is interrupted."""
    run_streams(lambda: query)
