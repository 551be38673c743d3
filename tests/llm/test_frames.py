from itertools import accumulate

import numpy as np
import pytest

from actigrade.llm import components
from actigrade.llm.components import reduce_to_star_forests, build_star_forest
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_splits_words_on_ascii_whitespace_and_text_boundaries():
    words, offsets = Texts.of(
        [(text or "").encode() for text in EDGE_CASE_TEXTS]
    ).words()
    actual = [word.decode() for word in words]
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == list(
        map(words_of, EDGE_CASE_TEXTS)
    )


def test_blocks_do_not_split_texts():
    texts = [b"ab", b"", b"c", b"longer than a block", b"d"]
    assert [list(block) for block in Texts.of(texts).blocks(3)] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_star_forest_links_each_node_to_component_minimum():
    edges = np.array([[5, 3], [9, 5], [7, 7], [8, -1], [3, 9], [4, 9]]).T
    assert build_star_forest(edges).T.tolist() == [[4, 3], [5, 3], [8, -1], [9, 3]]


def test_size_limited_forests_preserve_connected_components(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_FOREST", 50)
    edges = np.random.default_rng(2).integers(900, size=(2, 500))
    forests = [
        np.stack(batch.columns)
        for batch in reduce_to_star_forests(np.split(edges, 50, axis=1))
    ]
    assert len(forests) > 5 and np.array_equal(
        build_star_forest(np.hstack(forests)), build_star_forest(edges)
    )
