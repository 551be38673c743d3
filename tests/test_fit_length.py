"""Tests for the number of boosting rounds requested on a large table."""

import numpy as np
import pytest

from actigrade.learning import early_stopping
from actigrade.learning.early_stopping import EarlyStopping
from actigrade.learning.learners import BASE_LEARNERS


@pytest.mark.parametrize(
    "name", ["gbt_subsampled", "gbt_min_leaf", "gbt_long", "gbt_histogram"]
)
@pytest.mark.parametrize("best", [30, 320, 5_000])
def test_large_table_produces_same_model_in_single_fit(name, best, monkeypatch):
    monkeypatch.setattr(early_stopping, "first_trees", lambda booster, count: count)
    learner = BASE_LEARNERS[name]
    loss_curve = (np.log(np.arange(1, 1001) / best) ** 2).tolist()
    requested_rounds = []
    baseline_model = EarlyStopping(learner).fit(
        lambda rounds: (None, loss_curve[:rounds])
    )
    single_fit_model = EarlyStopping(learner, 500_000).fit(
        lambda rounds: (requested_rounds.append(rounds), loss_curve[:rounds])
    )
    assert single_fit_model == baseline_model and len(requested_rounds) == 1
