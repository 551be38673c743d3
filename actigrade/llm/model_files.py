"""Save and load trained classifiers as JSON, so a model can be fitted once and applied to any number of corpora."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import SparkSession

from actigrade.llm.language_id import ByteNetwork
from actigrade.llm.quality_classifier import QualityModel
from actigrade.sources import files

Model = TypeVar("Model", ByteNetwork, QualityModel)


def save_model(
    spark: SparkSession, model: ByteNetwork | QualityModel, path: str
) -> None:
    """Write a model and its settings to a new file on any file system accessible to Spark."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; a model needs a new file")
    files.write_json(
        spark, path, {"kind": type(model).__name__, **model.export()}, indent=None
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved model, which scores identically to the original.

    Raises if the file is missing, is truncated or holds a different model type.
    """
    model_state = files.read_json(spark, path)
    if model_state is None:
        raise FileNotFoundError(f"No whole model at {path}")
    if model_state.get("kind") != model_class.__name__:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return model_class.restore(model_state)
