"""Tests for scratch directories and temporary session configuration."""

from types import SimpleNamespace

import pytest

from sensorlake.session import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    settings,
    get_shared_dir,
)


def cluster_session(**conf: str) -> SimpleNamespace:
    """Return a stub SparkSession that simulates running on a cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_shared_dir():
    session = cluster_session(**{CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = new_scratch_path(session, "lake")
    second_path = new_scratch_path(session, "lake")
    assert first_path.startswith("hdfs:///shared/lake-") and first_path != second_path


def test_cluster_requires_configured_shared_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session())


def test_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sensorlake.example": "on"}
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]
