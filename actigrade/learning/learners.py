"""Learner configurations and named presets with the study's hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from actigrade.operators.folds import ClassWeighting
from actigrade.study import SEED


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees that stop early after `patience` rounds without improvement on the held-out fold.

    If `keep_best` is set, the rounds after the best one are then discarded. If `validation_share` is set, early
    stopping uses that fraction of the training data instead, and the fold stays unseen. If `patience` is None, all
    rounds are run and kept.
    """

    depth: int
    max_rounds: int
    learning_rate: float = 0.05
    patience: int | None = 50
    keep_best: bool = True
    validation_share: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf_rows: int = 1
    bins: int = 64
    seed: int = SEED


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters."""

    trees: int
    depth: int
    seed: int = SEED


@dataclass(frozen=True)
class Linear:
    """Least-squares regression on unscaled features with an unpenalised intercept.

    `ridge` is the L2 penalty relative to the sum of squared errors; `lasso` is the L1 penalty relative to half the
    mean squared error.
    """

    ridge: float = 0.0
    lasso: float = 0.0


Learner = Boosting | Forest | Linear

# Presets for the base (level-1) learners, trained on subject features. MLlib has no penalty on leaf values, so a
# minimum leaf size provides the regularisation.
BASE_LEARNERS: Mapping[str, Learner] = {
    "gbt_subsampled": Boosting(
        depth=5, max_rounds=500, row_share=0.8, column_share=0.8, min_leaf_rows=20
    ),
    "gbt_min_leaf": Boosting(depth=6, max_rounds=500, min_leaf_rows=30),
    "gbt_long": Boosting(depth=6, max_rounds=1000, min_leaf_rows=60),
    "random_forest": Forest(trees=200, depth=8),
    "gbt_histogram": Boosting(
        depth=6,
        max_rounds=500,
        patience=10,
        keep_best=False,
        validation_share=0.1,
        min_leaf_rows=20,
        bins=255,
    ),
}

# Presets for the meta (level-2) learners, which are trained only on base model scores and are kept shallow.
META_LEARNERS: Mapping[str, Learner] = {
    "gbt_subsampled": Boosting(
        depth=3, max_rounds=100, patience=None, row_share=0.8, column_share=0.8
    ),
    "gbt_min_leaf": Boosting(depth=3, max_rounds=100, patience=None, min_leaf_rows=20),
    "gbt_long": Boosting(depth=4, max_rounds=200, patience=None),
    "random_forest": Forest(trees=100, depth=5),
    "gbt_histogram": Boosting(
        depth=3, max_rounds=100, patience=None, min_leaf_rows=20, bins=255
    ),
    "ridge": Linear(ridge=1.0),
    "lasso": Linear(lasso=0.01),
    "least_squares": Linear(),
}

BASE_MODELS = tuple(BASE_LEARNERS)
DEFAULT_META_LEARNER = "gbt_subsampled"

ModelChoice = Sequence[str] | Mapping[str, Learner]


def resolve_learners(
    models: ModelChoice, presets: Mapping[str, Learner] = BASE_LEARNERS
) -> dict[str, Learner]:
    """Resolve preset names to learners, raising on unknown names. A mapping of custom learners is used as is."""
    if not models:
        raise ValueError("Choose at least one model")
    if isinstance(models, Mapping):
        return dict(models)
    unknown = [name for name in models if name not in presets]
    if unknown:
        raise ValueError(f"Unknown models {unknown}; choose from {list(presets)}")
    return {name: presets[name] for name in models}


def resolve_learner(model: str | Learner) -> Learner:
    """Look up a base learner by name, or return a custom learner unchanged."""
    return resolve_learners([model])[model] if isinstance(model, str) else model


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model fit: the learner, held-out fold, class weighting and task type."""

    name: str
    learner: Learner
    held_out: int | None = None
    weighting: ClassWeighting = ClassWeighting.NONE
    classify: bool = False
