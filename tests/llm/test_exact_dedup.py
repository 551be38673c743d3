from collections import defaultdict

import pytest

from actigrade.llm.exact_dedup import ChunkingSettings
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

SMALL_CHUNKING = ChunkingSettings(min_bytes=16, mean_gap=32, max_bytes=128)


def expected_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]


def test_chunk_boundaries_are_content_defined():
    text = prose(1, 20_000).encode()
    chunks, offsets = SMALL_CHUNKING.chunks(
        Texts.of([text, b"", b"an insertion " + text, b"z" * 1000])
    )
    original, empty, shifted, uniform = (
        list(chunks)[start:end] for start, end in zip(offsets, offsets[1:])
    )
    assert (b"".join(original), empty, b"".join(uniform)) == (text, [], b"z" * 1000)
    assert all(16 <= len(chunk) <= 128 for chunk in original[:-1] + uniform[:-1])
    assert len(set(shifted) - set(original)) <= 3
