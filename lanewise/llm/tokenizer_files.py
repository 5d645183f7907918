"""Helpers to locate tokenizer files and to tokenize word by word when the output is equivalent."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

# Pre-tokenizer patterns whose matches never extend from a non-whitespace character into a space.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_LED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Normalisers whose output for a word does not depend on its position in the text.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")

_REMEMBERED_WORDS = 500_000
_REMEMBERED_LENGTH = 32


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer's path, under `TOKENIZER_DIR` by default. Only the driver needs the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_stage_steps(config: dict, stage: str) -> list[dict]:
    """Return the steps of a tokenizer's `normalizer` or `pre_tokenizer` stage."""
    step = config.get(stage)
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same tokens as the full text."""
    pre_tokenizers = get_stage_steps(config, "pre_tokenizer")
    first_step = pre_tokenizers[0] if pre_tokenizers else {}
    pattern = first_step.get("pattern", {}).get("Regex")
    return (
        (
            first_step.get("use_regex")
            or pattern in (SPACELESS_PATTERN, _SPACE_LED_PATTERN)
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_stage_steps(config, "normalizer")
        )
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


class WordCache(dict):
    """Bounded cache of the results of applying a function to each word of a text."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def over(self, text: str) -> Iterator:
        """Return an iterator of per-word results. Each word includes its leading whitespace."""
        words = iter(_SPACE_AFTER_WORD.split(text))
        return chain([self._compute(next(words))], map(self.__getitem__, words))

    def __missing__(self, word: str) -> object:
        result = self._compute(" " + word)
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(_REMEMBERED_WORDS // 4):
                    self.popitem()
            self[word] = result
        return result
