"""Helpers for writing and logging job reports."""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import get_shared_dir
from sensorlake.sources.folders import Location

LOG = logging.getLogger("sensorlake")

REPORT_FOLDER_SETTING = "spark.sensorlake.reportFolder"


def write_report(title: str, df: DataFrame) -> list[dict]:
    """Collect a small summary (about one row per city), write and log it, and return its rows.

    The report is a JSON Lines file named by timestamp and title. It is written to the directory
    set by ``REPORT_FOLDER_SETTING``, which defaults to ``reports`` under the shared directory.
    """
    spark = df.sparkSession
    lines = list(iter_json_lines(df))
    report_dir = (
        spark.conf.get(REPORT_FOLDER_SETTING, None)
        or f"{get_shared_dir(spark)}/reports"
    )
    file_name = (
        f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}-{title}.jsonl"
    )
    file_name = re.sub(r"[^\w.]+", "-", file_name)
    Location(spark, f"{report_dir}/{file_name}").create_file(
        "".join(f"{line}\n" for line in lines)
    )
    LOG.info("%s:", title)
    for line in lines:
        LOG.info("  %s", line)
    return [json.loads(line) for line in lines]


def iter_json_lines(df: DataFrame) -> Iterator[str]:
    """Yield each row as a JSON string with UTC timestamps, fetching one partition at a time."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    lines = df.select(F.to_json(F.struct("*"), options))
    return (line for (line,) in lines.toLocalIterator())
