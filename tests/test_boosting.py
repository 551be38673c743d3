from dataclasses import replace

import numpy as np
import pytest

from actigrade.learning import early_stopping
from actigrade.learning.early_stopping import EarlyStopping, find_best_round
from actigrade.learning.ensembles import first_trees
from actigrade.learning.learners import BASE_LEARNERS

ROWS = 900


def scores(model, df):
    return model.score(df, "pred").select("sii", "pred").toPandas()


def log_loss(model, df):
    predictions = scores(model, df)
    probabilities = np.stack(predictions.pred)
    assert probabilities.shape[1] == 4 and probabilities.sum(axis=1) == pytest.approx(1)
    return -np.log(
        probabilities[np.arange(len(predictions)), predictions.sii.astype(int)]
    ).mean()


def test_best_round_ignores_improvements_beyond_patience():
    losses = [5, 4, 4, 6, 3, 9, 9, 9, 1]
    assert [find_best_round(losses, patience) for patience in (1, 2, 3, 4)] == [
        2,
        2,
        5,
        9,
    ]


@pytest.mark.parametrize(
    ("name", "patience", "max_rounds", "rounds_run", "rounds_kept"),
    [
        ("gbt_subsampled", 50, 500, 130, 80),
        ("gbt_min_leaf", 50, 500, 130, 80),
        ("gbt_long", 50, 1000, 130, 80),
        ("gbt_histogram", 10, 500, 40, 40),
    ],
)
def test_early_stopping_respects_preset_patience(
    name, patience, max_rounds, rounds_run, rounds_kept, monkeypatch
):
    monkeypatch.setattr(early_stopping, "first_trees", lambda booster, count: count)
    preset = BASE_LEARNERS[name]
    improvement_rounds = [2, 10, 20, 30, 80, 131]
    loss_curve = (
        -np.searchsorted(improvement_rounds, range(1, 1001), "right")
    ).tolist()
    model = EarlyStopping(preset).fit(lambda rounds: (None, loss_curve[:rounds]))
    assert (preset.patience, preset.max_rounds) == (patience, max_rounds)
    assert (len(model.losses), model.ensemble) == (rounds_run, rounds_kept)


@pytest.mark.parametrize(
    ("bests", "most_fits"),
    [
        ([3, 20, 9, 41, 1], 5),
        ([115, 90, 150, 70, 130], 5),
        ([300, 260, 380, 330, 290], 6),
        ([5_000] * 5, 7),
    ],
)
def test_round_count_is_shared_across_folds_to_limit_refits(
    bests, most_fits, monkeypatch
):
    monkeypatch.setattr(early_stopping, "first_trees", lambda booster, count: count)
    early_stopper = EarlyStopping(BASE_LEARNERS["gbt_long"])
    requested_rounds = []

    def fit_fold(best_round):
        loss_curve = (np.log(np.arange(1, 1001) / best_round) ** 2).tolist()
        return early_stopper.fit(
            lambda rounds: (requested_rounds.append(rounds), loss_curve[:rounds])
        )

    models = list(map(fit_fold, bests))
    assert [model.ensemble for model in models] == [
        min(best_round, 1000) for best_round in bests
    ]
    assert [len(model.losses) for model in models] == [
        min(best_round + 50, 1000) for best_round in bests
    ]
    assert len(requested_rounds) <= most_fits
