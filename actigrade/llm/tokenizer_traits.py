"""Inspect the configuration of a `tokenizers` tokenizer to determine how it handles whitespace."""

from __future__ import annotations

import json
import re

from tokenizers import Tokenizer

# Normalisers that operate within words and preserve whitespace boundaries.
WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Pre-tokenizers that split on whitespace and drop it, and those that only process each piece independently.
WHITESPACE_PRE_TOKENIZERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
PIECEWISE_PRE_TOKENIZERS = ("ByteLevel", "Digits", "Punctuation")

# Matches regexes that cannot match or inspect whitespace: alternations of literal letters, letter and number
# character classes, and negated classes that exclude whitespace.
_ATOM = r"(?:[\w']|\\p\{[LN]\}|\[(?:\\p\{[LN]\})+\]|\[\^\\s(?:\\p\{[LN]\})*\])\+?"
SPACELESS_PATTERN = re.compile(rf"(?:{_ATOM})+(?:\|(?:{_ATOM})+)*")


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether a text's ids are guaranteed to equal its words' ids concatenated. False if any step is unknown."""
    normalisers = _get_pipeline_steps(tokenizer.normalizer)
    pre_tokenizers = _get_pipeline_steps(tokenizer.pre_tokenizer)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        bool(pre_tokenizers)
        and _drops_whitespace(pre_tokenizers[0])
        and all(
            step["type"] in (*WHITESPACE_PRE_TOKENIZERS, *PIECEWISE_PRE_TOKENIZERS)
            for step in pre_tokenizers[1:]
        )
        and all(step in WORDWISE_NORMALISERS for step in normalisers)
        and not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        )
        and not getattr(tokenizer.model, "dropout", None)
    )


def _get_pipeline_steps(component: object | None) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers", config.get("pretokenizers", [config]))


def _drops_whitespace(pre_tokenizer: dict) -> bool:
    if pre_tokenizer["type"] != "Split":
        return pre_tokenizer["type"] in WHITESPACE_PRE_TOKENIZERS
    keeps_only_matches = (
        pre_tokenizer["invert"] and pre_tokenizer["behavior"] == "Removed"
    )
    return keeps_only_matches and bool(
        SPACELESS_PATTERN.fullmatch(pre_tokenizer["pattern"].get("Regex", ""))
    )
