import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from actigrade.llm import jaccard_join
from actigrade.llm.count_tree import BoundingBoxes, CountTree
from actigrade.llm.jaccard_join import JaccardSettings
from actigrade.llm.shingles import build_shingle_sets
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


def make_shingles(text, width=5):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_similar_pairs(sets, threshold_pct=80):
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= threshold_pct * len(sets[a] | sets[b])
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return " ".join(words)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\0aAé", "abcdefgh", "12345678"])).map("".join),
        min_size=2,
        max_size=2,
    )
)
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts):
    hashes, sizes = build_shingle_sets(Texts.of([text.encode() for text in texts]), 2)
    first, second = (make_shingles(text, 2) for text in texts)
    assert sizes.tolist() == [len(first), len(second)] and len(set(hashes)) == len(
        first | second
    )


@pytest.mark.parametrize("split", [0, 1, 20, 350])
def test_count_tree_candidates_match_jaccard_bound_with_box_pruning(split, monkeypatch):
    rng = np.random.default_rng(split)
    rows = np.arange(700)
    counts = rng.integers(20, size=(10, 16))[rows % 10] + rng.integers(
        3, size=(700, 16)
    )
    sizes = counts.sum(axis=1) + rng.integers(20, size=700)
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    expected = np.argwhere(
        np.triu(100 * bounds >= 80 * (sizes[:, None] + sizes - bounds), 1)
    )

    box_checks, may_link = [], BoundingBoxes.may_link
    monkeypatch.setattr(
        BoundingBoxes,
        "may_link",
        lambda *args: box_checks.append(may_link(*args)) or box_checks[-1],
    )
    trees = [
        CountTree(counts, sizes, side) for side in np.split(rows, [split]) if len(side)
    ]
    actual = [
        sorted(pair)
        for leaf in trees[0].candidates(trees[-1], 80, lambda *_: False)
        for pair in zip(*leaf)
    ]
    assert sorted(actual) == [
        [a, b] for a, b in expected if not split or a < split <= b
    ]
    assert sum(check.size for check in box_checks) < 700 * 700 / 4


@pytest.mark.parametrize("ours", [1, 40, 300])
def test_counts_near_duplicate_boxes_without_pairwise_comparison(ours, monkeypatch):
    monkeypatch.delattr(jaccard_join._EdgeCounter, "_overlaps")
    members = [
        {"component": node, "size": 52, "shared": [*range(50), 50 + node], "copies": 2}
        for node in range(300)
    ]
    neighbour_counts = (
        jaccard_join._EdgeCounter(pa.array(members), JaccardSettings())
        .count(ours)["partners"]
        .to_pylist()
    )
    assert neighbour_counts == (
        [2 * 299] * 300
        if ours == 300
        else [2 * (300 - ours)] * ours + [2 * ours] * (300 - ours)
    )
