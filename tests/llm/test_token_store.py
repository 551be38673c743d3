import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from actigrade.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from actigrade.llm.texts import Texts
from actigrade.llm.token_store import TokenIdSerialiser
from actigrade.sources import files
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b <|startoftext|>",
    prose(0, 150_000),
    *map(prose, range(1, 400)),
]

# Includes characters that normalisation composes, decomposes, reorders or replaces with spaces.
FRAGMENTS = [
    *"  \n\x1c\xa0\u2000aE1.İΣ\u0301\u0323\u0344\u0f73\u0958\u1100\u1161\u11a8\U0001d15e"
]
FRAGMENTS += ["'s", "<|endoftext|>"]


def reference_token_ids(tokenizer_name, texts, eos_token_id=2):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([text or "" for text in texts], False, False)
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


@pytest.fixture(scope="module")
def expected():
    return reference_token_ids(WORD_TOKENIZER, TEXTS)


@pytest.fixture(scope="module")
def serialiser():
    return TokenIdSerialiser(
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_bytes(), 2
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(serialiser, texts):
    buffers = serialiser.serialise(Texts.of([text.encode() for text in texts]))
    expected_ids = [
        [*serialiser.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert (
        serialiser.words
        and [np.frombuffer(buffer, "<u2").tolist() for buffer in buffers]
        == expected_ids
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["new york"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("new york", "city")
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(r"new york|\p{L}+"), "removed", invert=True),
        ),
    ],
    ids=["added token", "normaliser", "pre-tokenizer"],
)
def test_falls_back_to_full_text_encoding_when_tokenizer_merges_words(change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    change(tokenizer)
    serialiser = TokenIdSerialiser(tokenizer.to_str().encode(), 2)
    (ids,) = serialiser.serialise(Texts.of([b"in new york"]))
    assert serialiser.words is None
    assert np.frombuffer(ids, "<u2").tolist() == [
        *tokenizer.encode("in new york", add_special_tokens=False).ids,
        2,
    ]
