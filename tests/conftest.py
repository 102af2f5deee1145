import json
import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorlake.reporting import LOG, REPORT_FOLDER_SETTING
from sensorlake.schemas import DATASETS
from sensorlake.session import build_session, settings
from sensorlake.streaming.runs import StreamCheckpoint
from tests.awkward import generate_edge_case_datasets
from tests.building import AppendableLog, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={spark_dir}",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_datasets()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASETS, [])
    )


@pytest.fixture
def progress(spark, tmp_path) -> StreamCheckpoint:
    return StreamCheckpoint(spark, str(tmp_path / "progress"))


@pytest.fixture
def told(caplog) -> pytest.LogCaptureFixture:
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, LOG.name)
    return caplog


@pytest.fixture
def reported(spark, tmp_path_factory) -> Iterator[Callable[[str], list[dict]]]:
    """Yield a function that reads the rows of the latest report with a given title."""
    report_dir = tmp_path_factory.mktemp("reports")

    def read_latest_report(title: str) -> list[dict]:
        report_path = max(report_dir.glob(f"*-{title.replace(' ', '-')}.jsonl"))
        return list(map(json.loads, report_path.read_text().splitlines()))

    with settings(spark, {REPORT_FOLDER_SETTING: str(report_dir)}):
        yield read_latest_report


@pytest.fixture
def log(spark, tmp_path) -> AppendableLog:
    return AppendableLog(spark, tmp_path / "log")
