import numpy as np
import pytest
from actigrade.operators.folds import ClassCounts, ClassWeighting
from actigrade.operators.relabelling import relabel_by_quartiles
from actigrade.plans.reports import relabel_submission
from actigrade.queries import scores, subjects


def test_class_weights_use_only_training_folds():
    class_counts = ClassCounts({(1, 0): 3, (2, 1): 1, (3, 2): 50})
    assert class_counts.weights(3, ClassWeighting.BALANCED) == pytest.approx(
        [2 / 3, 2, 0, 0]
    )
    assert class_counts.weights(3, ClassWeighting.SOFT) == pytest.approx(
        [0.816497, 1.414214, 0, 0]
    )
    assert class_counts.weights(None, ClassWeighting.NONE) == [1, 1, 1, 0]
