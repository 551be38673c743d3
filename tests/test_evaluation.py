import numpy as np
import pytest

from actigrade.operators import blending
from actigrade.plans.explanation import evaluate_scores
from actigrade.queries import scores
from actigrade.sources.tables import read_csv
from actigrade.study import DEFAULT_THRESHOLDS
from tests.helpers import NAN, apply_thresholds, kappa


def assert_kappas_are_exact(row, labels, raw_scores):
    thresholds = (row.cut_1, row.cut_2, row.cut_3)
    assert row.n == len(labels) and np.isfinite(thresholds).all()
    assert row.qwk == pytest.approx(
        kappa(labels, apply_thresholds(raw_scores, thresholds))
    )
    assert row.default_qwk == pytest.approx(
        kappa(labels, apply_thresholds(raw_scores, DEFAULT_THRESHOLDS))
    )
    assert row.qwk is None or row.qwk >= row.default_qwk


def test_fold_weight_is_zero_for_undefined_score_and_one_for_absent_score():
    assert blending.compute_fold_weights({"m": [0.5, -0.2, NAN, None]}, "m") == [
        0.5,
        0,
        0,
        0,
        1,
    ]
    assert blending.compute_fold_weights({}, "m") == [1] * 5
