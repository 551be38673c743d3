"""Patience-based early stopping for MLlib's gradient-boosted trees.

MLlib can only stop at the first round without improvement, and it can't resume training. However, a longer fit
reproduces the trees of a shorter one, so it is enough to train for sufficient rounds, evaluate the validation loss
per round, and truncate the booster. Folds of the same learner need similar round counts, so they share estimates.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence

import numpy as np

from actigrade.learning.ensembles import Booster, first_trees
from actigrade.learning.learners import Boosting
from actigrade.learning.models import TreeModel

Attempt = tuple[Booster, list[float]]

# Safety factor on the estimated best round, because a fit with too few rounds must be rerun from scratch.
HEADROOM = 1.4

# Maximum extrapolation distance as a multiple of the patience, because noise alone soon exhausts a low patience.
HORIZON = 6

# Initial estimate of best_round * learning_rate / sqrt(rows). More rows delay overfitting.
STEPS_PER_ROOT_ROW = 0.05


def find_best_round(losses: Sequence[float], patience: int) -> int:
    """Return the first round with the lowest loss, stopping after `patience` consecutive rounds without improvement."""
    best_round = 1
    for round_no, loss in enumerate(losses, 1):
        if round_no <= best_round + patience and loss < losses[best_round - 1]:
            best_round = round_no
    return best_round


def estimate_best_round(losses: Sequence[float], patience: int) -> float:
    """Return the best round if the loss has stopped improving, otherwise extrapolate it.

    Validation loss is roughly quadratic in log(round), so the estimate is the minimum of a fitted parabola.
    """
    best_round = find_best_round(losses, patience)
    num_rounds = len(losses)
    if best_round + patience <= num_rounds or num_rounds < 4:
        return best_round
    log_rounds = np.log(np.arange(1, num_rounds + 1) / num_rounds)
    curvature, slope, _ = np.polyfit(
        log_rounds[num_rounds // 4 :], losses[num_rounds // 4 :], 2
    )
    log_candidates = np.linspace(0, math.log1p(HORIZON * patience / num_rounds))
    return num_rounds * math.exp(
        log_candidates[np.argmin((curvature * log_candidates + slope) * log_candidates)]
    )


class EarlyStopping:
    """Early stopping state for one learner, shared by the threads that fit its folds.

    The first fold runs a short pilot fit while the others wait. Later fits derive their round count from the largest
    estimate so far. The round count affects only the number of attempts, never the resulting model. If `rows` is
    large enough that over half of `max_rounds` is likely needed, the pilot is skipped and every fit uses `max_rounds`.
    """

    def __init__(self, learner: Boosting, rows: int = 0):
        self.patience = learner.patience
        self.max_rounds = learner.max_rounds
        self.keep_best = learner.keep_best
        estimated_rounds = (
            HEADROOM * STEPS_PER_ROOT_ROW * math.sqrt(rows) / learner.learning_rate
            + self.patience
        )
        self._expected_bests: list[float] = (
            [self.max_rounds] if 2 * estimated_rounds > self.max_rounds else []
        )
        self._scouting = threading.Lock()

    def fit(self, train_fn: Callable[[int], Attempt]) -> TreeModel:
        """Fit one fold with early stopping.

        `train_fn` trains for a given number of rounds and returns the booster and its per-round validation losses.
        """
        with self._scouting:
            pilot_attempt = None if self._expected_bests else self._attempt(train_fn)
        booster, losses = pilot_attempt or self._attempt(train_fn)
        while len(losses) < min(
            (best_round := find_best_round(losses, self.patience)) + self.patience,
            self.max_rounds,
        ):
            booster, losses = self._attempt(train_fn)
        last_round = best_round + self.patience
        return TreeModel(
            first_trees(booster, best_round if self.keep_best else last_round),
            losses[:last_round],
        )

    def _attempt(self, train_fn: Callable[[int], Attempt]) -> Attempt:
        num_rounds = (
            math.ceil(HEADROOM * max(self._expected_bests, default=2 * self.patience))
            + self.patience
        )
        booster, losses = train_fn(
            num_rounds if HEADROOM * num_rounds < self.max_rounds else self.max_rounds
        )
        self._expected_bests.append(
            max(estimate_best_round(losses, self.patience), self.patience)
        )
        return booster, losses
