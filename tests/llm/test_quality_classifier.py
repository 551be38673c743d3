import math
import re

import numpy as np
import pytest
import xxhash
from actigrade.llm.quality_classifier import (
    ClassifierSettings,
    FtrlOptimizer,
    hash_ngrams,
)
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(doc_id):
    """Generate clean text for even ids and synthetic low-quality text for odd ids."""
    clean_text = prose(doc_id)
    return [
        clean_text,
        clean_text.replace(" ", "$$$ "),
        clean_text,
        f"stuck{doc_id} " * 60,
    ][doc_id % 4]


def test_unigram_and_bigram_features_are_l2_normalised_per_text():
    doc_indices, features, values = hash_ngrams(
        Texts.of([b"A b, a", b"", b"a B , A", b"b"]), ClassifierSettings()
    )
    assert np.bincount(doc_indices).tolist() == [6, 0, 6, 1]
    assert np.bincount(doc_indices, values**2) == pytest.approx([1, 0, 1, 1])
    assert features[doc_indices == 0].tolist() == features[doc_indices == 2].tolist()


def test_each_ftrl_update_minimises_regularised_loss():
    settings = ClassifierSettings(hash_bits=1, alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    optimizer = FtrlOptimizer(settings)
    grid = np.linspace(-2, 2, 40_001)
    objective = (
        settings.l1 * abs(grid)
        + (settings.l2 + settings.beta / settings.alpha) / 2 * grid**2
    )
    grad_sq_sum = 0.0
    for value, label in [(0.4, 1), (2.0, 1), (-1.0, 0), (1.5, 1), (3.0, 0)]:
        weight, _, intercept = optimizer.leader(optimizer.sums, optimizer.squares)
        gradient = (1 / (1 + math.exp(-weight * value - intercept)) - label) * value
        sigma = (
            math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum)
        ) / settings.alpha
        objective = objective + gradient * grid + sigma / 2 * (grid - weight) ** 2
        grad_sq_sum = grad_sq_sum + gradient**2
        optimizer.update(np.array([0]), np.array([value]), label)
        assert optimizer.leader(optimizer.sums, optimizer.squares)[0] == pytest.approx(
            grid[objective.argmin()], abs=1e-4
        )
