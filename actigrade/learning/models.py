"""Fitted models. Each adds a score or class probabilities to an encoded DataFrame in one pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from actigrade.functions.columns import columns_except
from actigrade.learning.dataset import MAX_UNPACKED_SLOTS, VECTOR
from actigrade.learning.ensembles import Booster, Ensemble, Regressor, load_ensemble
from actigrade.learning.sequential import with_probabilities
from actigrade.learning.tree_arrays import (
    TreeArrays,
    class_probabilities,
    regression_score,
)
from actigrade.sources import files

# Output column for an ensemble's prediction or probabilities.
OUTPUT = "_output0"

ARRAYS_FILE = "trees.npz"

_PACKED = "_packed_vector"


@dataclass(frozen=True)
class TreeModel:
    """An MLlib tree ensemble: a random forest, a GBT regressor, or a continuation-ratio GBT classifier.

    With early stopping, `losses` holds the validation RMSE or four-class log loss after each round.
    If the trees are already saved in MLlib format, `saved_at` is their directory. Ensembles trained in shared passes
    also hold their trees as `arrays` for faster scoring.
    """

    ensemble: Ensemble
    losses: Sequence[float] = ()
    saved_at: str | None = None
    arrays: TreeArrays | None = field(default=None, repr=False, compare=False)

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.ensemble.getNumTrees

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted score or class probabilities as `output_col`."""
        if self.arrays is not None and isinstance(self.ensemble, Regressor):
            divisor = 1 if isinstance(self.ensemble, Booster) else self.rounds
            return df.withColumn(output_col, regression_score(self.arrays, divisor))
        if self.arrays is not None:
            return df.withColumn(output_col, class_probabilities(self.arrays))
        if isinstance(self.ensemble, GBTClassificationModel):
            return with_probabilities(self.ensemble, df, output_col)
        use_dense = 0 < self.ensemble.numFeatures <= MAX_UNPACKED_SLOTS
        input_vector = (
            array_to_vector(vector_to_array(VECTOR)) if use_dense else col(VECTOR)
        )
        scored_df = self.ensemble.transform(
            df.withColumns({_PACKED: col(VECTOR), VECTOR: input_vector})
        )
        prediction = (
            col(OUTPUT)
            if isinstance(self.ensemble, Regressor)
            else vector_to_array(OUTPUT)
        )
        restored_df = scored_df.withColumn(VECTOR, col(_PACKED)).select(
            "*", prediction.alias(output_col, metadata={})
        )
        return restored_df.drop(*columns_except(scored_df, *df.columns))

    def importances(self, num_slots: int) -> list[float]:
        """Return the normalised impurity-based importance of each vector slot, uniform if the model has no splits."""
        # Slot 0 of a GBT classifier is the binary task index, and a truncated booster omits unused trailing slots.
        values = self.ensemble.featureImportances.toArray()[
            isinstance(self.ensemble, GBTClassificationModel) :
        ]
        values = (
            np.pad(values, (0, num_slots - len(values)))
            if values.any()
            else np.ones(num_slots)
        )
        return (values / values.sum()).tolist()

    def export(self, model_dir: str) -> dict:
        """Save the MLlib model and any tree arrays to the new directory `model_dir`, and return JSON metadata."""
        if self.saved_at:
            files.copy(SparkSession.active(), self.saved_at, f"{model_dir}/trees_0")
        else:
            self.ensemble.save(f"{model_dir}/trees_0")
        if self.arrays is not None:
            files.write_bytes(
                SparkSession.active(),
                f"{model_dir}/{ARRAYS_FILE}",
                self.arrays.to_bytes(),
            )
        return {
            "kind": "trees",
            "ensembles": [type(self.ensemble).__name__],
            "losses": list(self.losses),
        }

    @classmethod
    def restore(cls, metadata: Mapping, model_dir: str) -> TreeModel:
        """Load a model saved by `export`. Scoring falls back to MLlib if the arrays file is missing."""
        types, (name,) = {
            model_cls.__name__: model_cls for model_cls in Ensemble.__args__
        }, metadata["ensembles"]
        content = files.read_bytes(SparkSession.active(), f"{model_dir}/{ARRAYS_FILE}")
        arrays = None if content is None else TreeArrays.from_bytes(content)
        return cls(
            load_ensemble(types[name], f"{model_dir}/trees_0"),
            metadata["losses"],
            arrays=arrays,
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per vector slot."""

    intercept: float
    coefficients: list[float]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted score as `output_col`, using column arithmetic."""
        values = vector_to_array(VECTOR)
        terms = (
            values[index] * weight for index, weight in enumerate(self.coefficients)
        )
        return df.withColumn(output_col, sum(terms, lit(self.intercept)))

    def importances(self, num_slots: int) -> list[float]:
        """Return the absolute coefficient of each vector slot."""
        return [abs(self.coefficients[slot]) for slot in range(num_slots)]

    def export(self, model_dir: str) -> dict:
        """Return the whole model as a JSON-compatible dict, without writing any files."""
        return {
            "kind": "linear",
            "intercept": self.intercept,
            "coefficients": self.coefficients,
        }

    @classmethod
    def restore(cls, metadata: Mapping, model_dir: str) -> LinearModel:
        """Rebuild a model from the output of `export`."""
        return cls(metadata["intercept"], metadata["coefficients"])


Model = TreeModel | LinearModel

MODEL_CLASSES = {"trees": TreeModel, "linear": LinearModel}
