import numpy as np
import pytest

from actigrade.llm.language_id import (
    ByteNetwork,
    LanguageScorer,
    NetworkSettings,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose

FAST_SETTINGS = NetworkSettings(steps=150, max_documents=60)


def make_labelled_rows(start_id, rows_per_language):
    languages = [*SYLLABLES] * rows_per_language
    return [
        (doc_id, prose(doc_id, 30, lang), lang)
        for doc_id, lang in enumerate(languages, start_id)
    ]


def test_gradients_match_finite_differences():
    network = ByteNetwork(
        "xyz", NetworkSettings(window_bytes=12, filters_per_width=2, embedding_size=3)
    )
    for name in ("embedding", "filters", "filter_bias", "dense", "dense_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    rng = np.random.default_rng(3)
    windows = rng.integers(257, size=(6, 12))
    labels = rng.integers(3, size=6)

    def perturb_and_get_loss(weight, step):
        weight += step
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = (
            rng.normal(size=weight.shape)
            * 1e-7
            * (network.taps if weight is network.filters else 1)
        )
        assert perturb_and_get_loss(weight, step) - perturb_and_get_loss(
            weight, -step
        ) == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("widths", [(2, 3, 5), (1,), (6, 1, 4)])
def test_lookup_table_probabilities_match_convolution(widths):
    network = ByteNetwork("xyz", NetworkSettings(filter_widths=widths))
    windows = np.random.default_rng(4).integers(257, size=(9, 128), dtype=np.int16)
    assert LanguageScorer(network).probabilities(windows) == pytest.approx(
        network.probabilities(windows), abs=1e-6
    )
