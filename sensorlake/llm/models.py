"""Save and load fitted classifiers and extractors on any file system that Spark supports."""

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from sensorlake.llm.classifier import QualityModel
from sensorlake.llm.crf import ChainModel
from sensorlake.schemas import BYTES, TEXT, struct_of
from sensorlake.sources.datasets import create_small_df
from sensorlake.sources.tables import Table

_MODEL_CLASSES = {cls.__name__: cls for cls in (QualityModel, ChainModel)}
_SAVED_MODEL_SCHEMA = struct_of(kind=TEXT, part=TEXT, npy=BYTES, json=TEXT)


def save_model(
    spark: SparkSession, path: str, model: QualityModel | ChainModel
) -> None:
    """Save the model to ``path``, atomically replacing any existing model."""
    rows = [
        (type(model).__name__, name, *_serialize_value(value))
        for name, value in vars(model).items()
    ]
    Table(spark, path, _SAVED_MODEL_SCHEMA).replace(
        create_small_df(spark, rows, _SAVED_MODEL_SCHEMA)
    )


def load_model(spark: SparkSession, path: str) -> QualityModel | ChainModel:
    rows = Table(spark, path, _SAVED_MODEL_SCHEMA).read().collect()
    if not rows:
        raise FileNotFoundError(f"no model is saved at {path}")
    return _MODEL_CLASSES[rows[0].kind](
        **{row.part: _deserialize_value(row.npy, row.json) for row in rows}
    )


def _serialize_value(value: object) -> tuple[bytes | None, str | None]:
    if not isinstance(value, np.ndarray):
        return None, json.dumps(value)
    with io.BytesIO() as buffer:
        np.save(buffer, value)
        return buffer.getvalue(), None


def _deserialize_value(npy_bytes: bytes | None, json_text: str | None) -> object:
    return (
        json.loads(json_text) if npy_bytes is None else np.load(io.BytesIO(npy_bytes))
    )
